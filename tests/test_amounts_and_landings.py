"""Large and precise amounts, lines without a code, and landings out of order."""

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from corpdata.functions.exact import exact_sums
from corpdata.functions.numbers import cents
from corpdata.functions.text import fold
from corpdata.operators import accounts, landings
from corpdata.plans import accounts as plans
from corpdata.sources.store import Warehouse
from corpdata.sources.tables import stream_table
from corpdata.streaming import gold

LINES = "enterprise_number string, file_name string, line_no int, code string, value string, landed_at timestamp"


def _lines(spark, *code_values):
    # made-up account lines
    day = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([("0200000001", "2023_1.csv", i, c, v, day)
                                  for i, (c, v) in enumerate(code_values, start=1)], LINES)


def test_large_and_precise_amounts_count(spark):
    row = accounts.account_sums(_lines(spark, ("70", "1e23"), ("60", "0,1234567"))).collect()[0]
    assert float(row.chiffre_affaires) == 1e23
    assert float(row.achats) == 0.1234567


LARGE = [("70", "1e26"), ("60", "0.0000000000004"), ("10", "9e25"), ("11", "9e25"), ("9904", "1e300"), ("9904", "-1e300"),
         ("9904", "7,25"), ("9901", "1e400"), ("100", "-0.5")]


def _check_large(row):
    assert (row.chiffre_affaires, row.achats, row.fonds_propres) == (1e26, 4e-13, 1.8e26)
    assert (row.resultat_net, row.ebit, row.capital_souscrit) == (7.25, 0.0, -0.5)


def test_gold_of_amounts_of_any_size(spark, tmp_path):
    _lines(spark, *LARGE).coalesce(1).write.parquet(str(tmp_path / "filing_line.parquet"))
    _check_large(plans.gold_build(spark, str(tmp_path)).first())
    _check_large(plans.gold_stream(spark, str(tmp_path)).first())
    warehouse = Warehouse(spark, str(tmp_path / "stream"))
    for i in range(3):  # single amounts in batches of their own, one batch repeated
        gold.process_batch(warehouse, _lines(spark, *LARGE).filter(F.col("line_no") % 2 == i % 2), i)
    _check_large(gold.current_gold(spark, warehouse).first())


def test_sums_equal_fractions(spark):
    rng = random.Random(1)
    texts = [(i % 40, f"{rng.choice(['', '-', '+'])}{rng.randrange(10 ** rng.randint(1, 30))}."
              f"{rng.randrange(10 ** rng.randint(1, 25))}e{rng.randint(-40, 40)}") for i in range(150)]
    texts += [(50, "1e24"), (50, "-999999999999999999999999"), (51, "5e-324"), (52, "n.a."), (52, None)]
    got = exact_sums(spark.createDataFrame(texts, "k int, t string"), ["k"], {"x": F.col("t"), "none": F.lit("")}).collect()
    want = {k: float(sum(Fraction(t) for i, t in texts if i == k)) for k in {k for k, _ in texts if k != 52}}
    assert {r.k: r.x for r in got} == want | {52: None}
    assert {r.none for r in got} == {None}


def test_cents_are_rounded_once(spark):
    texts = [("0.00499999999999",), ("0,005",), ("-0.005",), ("1e17",), ("1e18",), ("x",)]
    got = spark.createDataFrame(texts, "t string").select(cents("t")).collect()
    assert [None if r[0] is None else float(r[0]) for r in got] == [0, 0.01, -0.01, 1e17, None, None]


def test_case_folding(spark):
    texts = ["ſ", "µ", "ﬁ", "Straße", "STRAẞE", "ΟΔΟΣ", "οδος", "ı", "I", "İ", "É", "ŉ"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", fold("t").alias("f")).collect()
    assert {r.t: r.f for r in got} == {t: t.casefold() for t in texts}


def test_malformed_lines_without_a_code_are_reported(spark):
    found = landings.malformed_amounts(_lines(spark, (None, "n.a."), ("70", "1e30"), ("60", "x"))).collect()
    assert {(r.code, r.n_malformed) for r in found} == {(None, 1), ("60", 1)}


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    spark.range(10).repartition(3).write.parquet(str(tmp_path / "things.parquet"))
    query = (stream_table(spark, str(tmp_path), "things").writeStream.format("memory").queryName("things_seen")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("things_seen").count() == 10
