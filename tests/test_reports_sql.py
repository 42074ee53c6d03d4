"""Gold reports agree with their SQL statements."""

import pytest

from corpdata.plans import reports as P
from tests.oracle import assert_same

CASES = [
    (P.latest_year_kpis, P.LATEST_YEAR_KPIS_SQL),
    (P.kpi_display, P.KPI_DISPLAY_SQL),
    (P.financial_history, P.FINANCIAL_HISTORY_SQL),
    (P.income_flow_edges, P.INCOME_FLOW_EDGES_SQL),
    (P.revenue_growth, P.REVENUE_GROWTH_SQL),
    (P.top_revenue_by_sector, P.TOP_REVENUE_BY_SECTOR_SQL),
    (P.sector_year_summary, P.SECTOR_YEAR_SUMMARY_SQL),
    (P.sector_cohort_financials, P.SECTOR_COHORT_FINANCIALS_SQL),
    (P.cohort_income_flows, P.COHORT_INCOME_FLOWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, duck_mid, job, sql):
    assert_same(job(spark, mid_dir), duck_mid, sql)
