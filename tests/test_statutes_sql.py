"""Statute jobs agree with their SQL statements."""

import pytest

from corpdata.plans import statutes as P
from tests.oracle import assert_same

CASES = [
    (P.statute_listing_merge, P.STATUTE_LISTING_MERGE_SQL),
    (P.payload_verdicts, P.PAYLOAD_VERDICTS_SQL),
    (P.payload_landing, P.PAYLOAD_LANDING_SQL),
    (P.statutes_to_fetch, P.STATUTES_TO_FETCH_SQL),
    (P.statute_manifest_build, P.STATUTE_MANIFEST_BUILD_SQL),
    (P.statute_counts, P.STATUTE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, duck_mid, job, sql):
    assert_same(job(spark, mid_dir), duck_mid, sql)


def test_walk_rules_on_made_up_pages(spark):
    # Made-up listing pages for the test: 45 items announced, pages of 20, 20 and 5.
    import json

    def page(offset, n, total=45, status=200, ctype="application/json", body=None):
        items = [{"documentId": f"d{offset + i}", "deedDate": None, "documentStatus": "DONE",
                  "documentTitle": "t"} for i in range(n)]
        text = body if body is not None else json.dumps({"statutes": items, "totalItems": total})
        return ("statutes", "0200000001", offset, "2024-01-01 00:00:00", status, ctype, text)

    schema = ("source string, enterprise_number string, page_offset int, fetched_at string, "
              "http_status int, content_type string, body string")
    from corpdata.operators.statutes import listing_walk
    # pages come in no order, one of them saved twice
    full = spark.createDataFrame([page(20, 20), page(0, 20), page(40, 5), page(0, 20)], schema)
    walked = listing_walk(full).orderBy("pos").collect()
    assert [(r.pos, r.documentId) for r in walked] == [(i + 1, f"d{i}") for i in range(45)]
    broken = spark.createDataFrame([page(0, 20), page(20, 0, body="<html>"), page(40, 5)], schema)
    assert listing_walk(broken).count() == 20
