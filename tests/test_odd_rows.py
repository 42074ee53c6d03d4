"""Every job with a SQL restatement agrees with it on tables full of nulls and repeats."""

import os

import pytest

from tests import (test_accounts_sql, test_companies_sql, test_filings_sql, test_register_sql, test_reports_sql,
                   test_statutes_sql)
from tests.oracle import assert_same

CASES = [c for m in (test_accounts_sql, test_register_sql, test_reports_sql, test_filings_sql,
                     test_statutes_sql, test_companies_sql) for c in m.CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, duck_odd, job, sql):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd-row tables next to the scale folders")
    assert_same(job(spark, odd_dir), duck_odd, sql)
