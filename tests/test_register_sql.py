"""Register jobs agree with their SQL statements."""

import pytest

from corpdata.plans import register as P
from tests.oracle import assert_same

CASES = [
    (P.register_load, P.REGISTER_LOAD_SQL),
    (P.register_csv_load, P.REGISTER_CSV_LOAD_SQL),
    (P.load_counts, P.LOAD_COUNTS_SQL),
    (P.code_dictionaries, P.CODE_DICTIONARIES_SQL),
    (P.enterprise_nest, P.ENTERPRISE_NEST_SQL),
    (P.silver_build, P.SILVER_BUILD_SQL),
    (P.main_activity, P.MAIN_ACTIVITY_SQL),
    (P.cohort_ledger_seed, P.COHORT_LEDGER_SEED_SQL),
    (P.notary_check_candidates, P.NOTARY_CHECK_CANDIDATES_SQL),
    (P.enterprise_batch, P.ENTERPRISE_BATCH_SQL),
    (P.orphan_children, P.ORPHAN_CHILDREN_SQL),
    (P.register_quality, P.REGISTER_QUALITY_SQL),
    (P.establishment_summary, P.ESTABLISHMENT_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, duck_mid, job, sql):
    assert_same(job(spark, mid_dir), duck_mid, sql)
