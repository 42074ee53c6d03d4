"""Properties: idempotent merges, results that ignore partitioning, nesting keeps parents."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from corpdata.operators import accounts as A
from corpdata.operators import register as R
from corpdata.operators.merge import merge_replace
from corpdata.plans.register import load_register

rows = st.lists(st.tuples(st.integers(0, 6), st.integers(-5, 5)), max_size=12)


@settings(max_examples=8, deadline=None)
@given(target=rows, updates=rows)
def test_merge_is_idempotent_and_replaces(spark, target, updates):
    upd = dict(updates)
    tgt = dict(target)
    t = spark.createDataFrame(sorted(tgt.items()), "k int, v int")
    u = spark.createDataFrame(sorted(upd.items()), "k int, v int")
    once = merge_replace(t, u, ["k"])
    twice = merge_replace(once, u, ["k"])
    want = {**tgt, **upd}
    assert dict((r.k, r.v) for r in once.collect()) == want
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == len(want)


def test_gold_ignores_partitioning(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "filing_line.parquet"))
    base = sorted(A.gold_rows(lines).collect())
    for n in (1, 3, 17):
        assert sorted(A.gold_rows(lines.repartition(n)).collect()) == base


def test_nesting_keeps_every_parent(spark, small_dir):
    reg = load_register(spark, small_dir)
    nested = R.enterprise_nest(reg)
    assert nested.count() == reg["enterprise"].count()
    n_children = sum(r[0] for r in nested.selectExpr("size(activities)").collect())
    matched = reg["activity"].join(reg["enterprise"].select(
        reg["enterprise"]["EnterpriseNumber"].alias("EntityNumber")), "EntityNumber").count()
    assert n_children == matched
