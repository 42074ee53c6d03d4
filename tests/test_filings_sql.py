"""Deposit, filing-KPI and ledger jobs agree with their SQL statements."""

import pytest

from corpdata.plans import filings as P
from tests.oracle import assert_same

CASES = [
    (P.deposits_current, P.DEPOSITS_CURRENT_SQL),
    (P.deposit_download_plan, P.DEPOSIT_DOWNLOAD_PLAN_SQL),
    (P.filing_kpis_build, P.FILING_KPIS_BUILD_SQL),
    (P.filing_payload_landing, P.FILING_PAYLOAD_LANDING_SQL),
    (P.gold_from_files, P.GOLD_FROM_FILES_SQL),
    (P.filing_kpis_from_bodies, P.FILING_KPIS_FROM_BODIES_SQL),
    (P.filing_kpi_history, P.FILING_KPI_HISTORY_SQL),
    (P.gold_kpi_reconciliation, P.GOLD_KPI_RECONCILIATION_SQL),
    (P.response_health, P.RESPONSE_HEALTH_SQL),
    (P.attempt_outcomes, P.ATTEMPT_OUTCOMES_SQL),
    (P.ledger_refresh, P.LEDGER_REFRESH_SQL),
    (P.ledger_claim, P.LEDGER_CLAIM_SQL),
    (P.ledger_handout, P.LEDGER_HANDOUT_SQL),
    (P.ledger_progress, P.LEDGER_PROGRESS_SQL),
    (P.cohort_funnel, P.COHORT_FUNNEL_SQL),
    (P.cohort_filing_coverage, P.COHORT_FILING_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, duck_mid, job, sql):
    assert_same(job(spark, mid_dir), duck_mid, sql)
