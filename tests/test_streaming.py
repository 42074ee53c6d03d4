"""Streaming gold and ledger equal their batch jobs, whatever the arrival order."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from corpdata.plans import accounts, filings
from corpdata.sources.parts import PartedTable
from corpdata.sources.store import Warehouse
from corpdata.streaming import gold as SG
from tests.oracle import assert_same, duck


def _land_parts(src_dir, table, out_dir, n_parts, seed, names=None):
    """Write ``table`` as shuffled part files, with some rows repeated in a later part."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    import numpy as np
    rng = np.random.default_rng(seed)
    order = rng.permutation(t.num_rows)
    t = t.take(pa.array(order))
    repeats = t.slice(0, max(1, t.num_rows // 20))
    bounds = np.linspace(0, t.num_rows, n_parts + 1).astype(int)
    paths = []
    for i in range(n_parts):
        part = t.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i == n_parts - 1:
            part = pa.concat_tables([part, repeats])
        name = (names or (lambda k: f"{table}-{k:03d}.parquet"))(i)
        path = os.path.join(out_dir, name)
        paths.append((path, part))
    return paths


def test_gold_stream_matches_batch_with_restart(spark, mid_dir, duck_mid):
    land = tempfile.mkdtemp(prefix="landing-")
    parts = _land_parts(mid_dir, "filing_line", land, 4, seed=7)
    for path, part in parts[:2]:
        pq.write_table(part, path)
    accounts.gold_stream(spark, land)
    for path, part in parts[2:]:
        pq.write_table(part, path)
    out = SG.gold_stream(spark, land, max_files_per_trigger=1)
    assert_same(out, duck_mid, accounts.GOLD_BUILD_SQL)


def test_gold_batch_replay_is_skipped(spark, mid_dir, duck_mid):
    land = tempfile.mkdtemp(prefix="landing-")
    lines = spark.read.parquet(os.path.join(mid_dir, "filing_line.parquet"))
    wh = Warehouse.for_data(spark, land)
    SG.process_batch(wh, lines, 0)
    SG.process_batch(wh, lines, 0)
    SG.process_batch(wh, lines, 1)
    assert_same(SG.current_gold(spark, wh), duck_mid, accounts.GOLD_BUILD_SQL)


def test_gold_stream_keeps_gold_codes_and_every_landing(spark, tmp_path):
    # made-up lines: the second landing has no code of gold, so the company-year goes
    rows = [("0200000001", "2023_A.csv", 1, "70", "5", 1), ("0200000001", "2023_A.csv", 2, "999", "6", 1),
            ("0200000001", "2023_A.csv", 1, "999", "7", 2), ("0200000002", "2023_B.csv", 1, "70", "8", 1)]
    lines = (spark.createDataFrame(rows, "enterprise_number string, file_name string, line_no int, code string, value string, t int")
             .selectExpr("* except(t)", "timestamp_seconds(t) AS landed_at"))
    assert {r.code for r in SG.new_lines(lines, None).collect()} == {"70"}
    wh = Warehouse(spark, str(tmp_path))
    SG.process_batch(wh, lines, 0)
    assert [(r.enterprise, r.chiffre_affaires) for r in SG.current_gold(spark, wh).collect()] == [("0200000002", 8.0)]


def test_ledger_stream_matches_batch(spark, mid_dir, duck_mid):
    land = tempfile.mkdtemp(prefix="landing-")
    for path, part in _land_parts(mid_dir, "fetch_attempt", land, 3, seed=3):
        pq.write_table(part, path)
    for t in ("enterprise", "denomination", "address", "activity", "contact",
              "establishment", "code"):
        os.symlink(os.path.join(mid_dir, f"{t}.parquet"), os.path.join(land, f"{t}.parquet"))
    from corpdata.streaming.ledger import ledger_stream
    from corpdata.plans.register import cohort
    out = ledger_stream(spark, land, cohort(spark, land), max_files_per_trigger=1)
    assert_same(out, duck_mid, filings.LEDGER_REFRESH_SQL)
    assert duck(mid_dir) is not None


def test_ledger_batch_replay_is_skipped(spark, mid_dir, duck_mid):
    from corpdata.operators import ledger as G
    from corpdata.plans.register import cohort
    from corpdata.streaming import ledger as SL
    land = tempfile.mkdtemp(prefix="landing-")
    attempts = spark.read.parquet(os.path.join(mid_dir, "fetch_attempt.parquet"))
    wh = Warehouse.for_data(spark, land)
    SL.process_batch(wh, attempts, 0)
    SL.process_batch(wh, attempts, 0)
    SL.process_batch(wh, attempts.limit(50), 1)
    out = G.apply_outcomes(cohort(spark, mid_dir), PartedTable(wh, SL.STATE).read())
    assert_same(out, duck_mid, filings.LEDGER_REFRESH_SQL)


def test_a_batch_of_attempts_writes_its_own_companies(spark, tmp_path):
    from corpdata.streaming import ledger as SL
    # made-up attempts: company, seq, finished, results
    def batch(*rows):
        return spark.createDataFrame([(c, s, "filings", None, done, n, None, None) for c, s, done, n in rows],
                                     "EnterpriseNumber string, seq bigint, worker string, started_at timestamp, "
                                     "finished boolean, n_results int, http_status int, message string")

    wh = Warehouse(spark, str(tmp_path))
    SL.process_batch(wh, batch(("a", 5, True, 0), ("a", 6, False, None), ("b", 1, True, 2)), 0)
    parts = PartedTable(wh, SL.STATE).parts()
    SL.process_batch(wh, batch(("a", 3, True, 4), ("a", 4, False, None), ("a", 5, True, 0), ("a", 9, False, None)), 1)
    assert len([p for p, f in PartedTable(wh, SL.STATE).parts().items() if parts[p] != f]) == 1
    states = {r.EnterpriseNumber: r for r in PartedTable(wh, SL.STATE).read().collect()}
    assert (states["a"]._first.outcome, states["a"]._last, states["a"]._n) == ("done", "running", 5)
    assert [tuple(r) for r in states["a"]._seen] == [(3, 6), (9, 9)] and states["b"]._n == 1
