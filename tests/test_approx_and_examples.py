"""Approximate jobs within their bounds, and worked examples of the two financial models."""

import math

from pyspark.sql import functions as F

from corpdata.operators import accounts as A
from corpdata.plans import accounts, reports


def test_distinct_filers_within_five_percent(spark, mid_dir, duck_mid):
    got = {r.year: r.n_companies_approx for r in accounts.distinct_filers_approx(spark, mid_dir).collect()}
    want = dict(duck_mid.execute(
        "SELECT TRY_CAST(substr(file_name, 1, 4) AS INTEGER) y, count(DISTINCT enterprise_number) "
        "FROM filing_line WHERE regexp_matches(file_name, '^[0-9]{4}_') GROUP BY 1").fetchall())
    assert set(got) == set(want)
    for y, n in want.items():
        assert abs(got[y] - n) <= 0.05 * n, (y, got[y], n)


def test_margin_quantiles_are_group_values_near_rank(spark, mid_dir):
    raw = reports.gold_ratios_raw(spark, mid_dir)
    main = reports._main(spark, mid_dir)
    groups = {}
    for r in reports.O.by_main_code(raw, main).collect():
        if r.marge_nette is not None:
            groups.setdefault((r.NaceCode, r.year), []).append(r.marge_nette)
    out = reports.sector_margin_quantiles(spark, mid_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = sorted(groups[(r.NaceCode, r.year)])
        assert r.n == len(vals)
        for q, p in ((25, r.p25), (50, r.p50), (75, r.p75)):
            assert p in vals
            tol = max(1, math.ceil(0.01 * len(vals)))
            target = q / 100 * len(vals)
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert any(abs(k - target) <= tol + 1 for k in ranks), (r, q)


def _lines(spark, rows):
    # Made-up account lines for the test: one file per reference, landed once.
    data = [("0200000001", f"2023_{ref}.csv", i + 1, code, value, "2024-01-01 00:00:00")
            for ref, lines in rows.items() for i, (code, value) in enumerate(lines)]
    schema = ("enterprise_number string, file_name string, line_no int, code string, "
              "value string, landed_at string")
    return spark.createDataFrame(data, schema).withColumn("landed_at", F.to_timestamp("landed_at"))


def test_gold_worked_example(spark):
    lines = _lines(spark, {"R1": [("70", "1000"), ("60", "400,50"), ("71", "0,50"), ("9901", "200"),
                                  ("9904", "150"), ("10", "500"), ("13", "250"), ("54", "60"),
                                  ("55", "40"), ("17", "150"), ("43", "50"), ("100", "500"),
                                  ("10/15", "999")]})
    g = A.gold_rows(lines).collect()[0]
    assert g.marge_brute == 600 and g.fonds_propres == 750 and g.tresorerie == 100
    assert g.dettes_financieres == 200 and g.marge_nette == 15 and g.roe == 20
    assert g.ratio_liquidite == 0.5 and math.isclose(g.taux_endettement, 26.6666666667)


def test_gold_zero_denominators_and_amendments(spark):
    only_net = A.gold_rows(_lines(spark, {"R1": [("9904", "-30")]})).collect()[0]
    assert (only_net.marge_nette, only_net.roe, only_net.ratio_liquidite) == (0, 0, 0)
    raw = A.gold_raw(_lines(spark, {"R1": [("9904", "-30")]})).collect()[0]
    assert raw.marge_nette is None
    assert A.gold_rows(_lines(spark, {"R1": [("10", "500")]})).count() == 0
    two = A.gold_rows(_lines(spark, {"R1": [("70", "100")], "R2": [("70", "120")]})).collect()[0]
    assert two.chiffre_affaires == 220
    bad = A.gold_rows(_lines(spark, {"R1": [("70", "1.234,56")]})).collect()[0]
    assert bad.chiffre_affaires == 0
