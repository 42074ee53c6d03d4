"""Gold and landed-line jobs agree with their SQL statements."""

import pytest

from corpdata.plans import accounts as P
from tests.oracle import assert_same

CASES = [
    (P.gold_build, P.GOLD_BUILD_SQL),
    (P.gold_ratios_raw, P.GOLD_RATIOS_RAW_SQL),
    (P.filing_code_values, P.FILING_CODE_VALUES_SQL),
    (P.filing_lines_compact, P.FILING_LINES_COMPACT_SQL),
    (P.amended_filings, P.AMENDED_FILINGS_SQL),
    (P.malformed_amounts, P.MALFORMED_AMOUNTS_SQL),
    (P.relanded_files, P.RELANDED_FILES_SQL),
    (P.late_filings, P.LATE_FILINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, duck_mid, job, sql):
    assert_same(job(spark, mid_dir), duck_mid, sql)
