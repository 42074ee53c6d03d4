"""Jobs over register, deeds and filings agree with their SQL statements."""

import pytest

from corpdata.plans import companies as P
from tests.oracle import assert_same

CASES = [
    (P.accounts_missing_from_gold, P.ACCOUNTS_MISSING_FROM_GOLD_SQL),
    (P.company_timeline, P.COMPANY_TIMELINE_SQL),
    (P.shared_seats, P.SHARED_SEATS_SQL),
    (P.lodging_by_municipality, P.LODGING_BY_MUNICIPALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, duck_mid, job, sql):
    assert_same(job(spark, mid_dir), duck_mid, sql)
