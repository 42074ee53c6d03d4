"""Company jobs on a few made-up companies, with results written by hand."""

import datetime as dt
import json

import pytest

from corpdata.functions.json import to_json_text
from corpdata.operators import ledger as G
from corpdata.operators.downloads import FileStore, newest_contents
from corpdata.operators.merge import upsert, upsert_parts
from corpdata.operators.register import column_profile, read_extract_csv, write_extract_csv
from corpdata.plans import companies, filings, register
from corpdata.sources.store import Warehouse

DAY = dt.datetime(2024, 1, 1)
LEDGER = "EnterpriseNumber string, Status string, Error string, n_attempts int"

# Made-up companies: 1 and 2 share a seat, 2 has no legal name, 4 has no accounts.
TABLES = {
    "enterprise": ("EnterpriseNumber string, Status string, JuridicalSituation string, TypeOfEnterprise string, "
                   "JuridicalForm string, JuridicalFormCAC string, StartDate string, line_no bigint",
                   [(f"0200.000.00{i}", "AC", "000", "2", "014", None, "01-02-2003", i) for i in (1, 2, 3, 4)]),
    "denomination": ("EntityNumber string, Language string, TypeOfDenomination string, Denomination string, "
                     "line_no bigint",
                     [("0200.000.001", "1", "003", "Shop", 1), ("0200.000.001", "1", "001", "HÔTEL Strauß", 2),
                      ("0200.000.001", "1", "001", "Later", 3), ("0200.000.003", "1", "001", "Acme", 4)]),
    "address": ("EntityNumber string, TypeOfAddress string, CountryFR string, Zipcode string, MunicipalityFR string, "
                "StreetFR string, HouseNumber string, Box string, DateStrikingOff string, line_no bigint",
                [("0200.000.001", "REGO", None, "1000", "Ville", "Rue  Haute", "1", None, None, 1),
                 ("0200.000.002", "REGO", "", "1000", "Ville", " rue HAUTE ", "1", "b", None, 2),
                 ("0200.000.003", "REGO", None, "1000", "Ville", "rue Haute", None, None, None, 3)]),
    "activity": ("EntityNumber string, ActivityGroup string, NaceVersion string, NaceCode string, "
                 "Classification string, line_no bigint", []),
    "contact": ("EntityNumber string, EntityContact string, ContactType string, Value string, line_no bigint", []),
    "establishment": ("EstablishmentNumber string, StartDate string, EnterpriseNumber string, line_no bigint",
                      [("2.000.000.001", "01-02-2004", "0200.000.001", 1)]),
    "code": ("Category string, Code string, Language string, Description string, line_no bigint", []),
    "filing_line": ("enterprise_number string, file_name string, line_no int, code string, value string, "
                    "landed_at timestamp",
                    [(f"020000000{i}", "2022_r.csv", 1, "70", "5", DAY) for i in (1, 2, 3)]),
    "register_page": ("NumeroBCE string, fetched_at timestamp, http_status int, html string",
                      [("0200000001", DAY, 200,
                        "<table><tr><td>Dénomination:</td><td>Hôtel STRAUSS SA</td></tr>"
                        "<tr><td>Nombre d'unités d'établissement (UE):</td><td>2</td></tr>"
                        "<tr><td><h2>Fonctions</h2></td></tr>"
                        "<tr><td>Gérant</td><td>Doe, Jo</td><td>2020</td></tr></table>"),
                       ("0200000002", DAY, 200, "<table><tr><td>Statut:</td><td>Actif</td></tr></table>")]),
}


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("made-up")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_seats_differ_by_more_than_case_and_spaces(spark, made_up):
    rows = [tuple(r) for r in companies.shared_seats(spark, made_up).collect()]
    assert rows == [(None, "1000", "rue haute", "1", 2, ["0200.000.001", "0200.000.002"])]


def _files(folder):
    return {str(f) for f in folder.rglob("*.parquet")}


def test_stored_files_change_only_for_newer_downloads(spark, tmp_path):
    store = FileStore(Warehouse(spark, str(tmp_path)), "files")

    def land(*rows):
        new = spark.createDataFrame([(p, DAY + dt.timedelta(days=d), bytearray(c)) for p, d, c in rows],
                                    "path string, fetched_at timestamp, content binary")
        found = store.land(new.select("path", "fetched_at"), newest_contents(new)).collect()
        return {(r.path, bytes(r.content), r.n_bytes) for r in found}

    assert store.read() is None and store.index() is None
    assert land(("a", 1, b"\x01"), ("a", 1, b"\xff"), ("a", 0, b"old"), ("b", 1, b"b")) == {("a", b"\xff", 1), ("b", b"b", 1)}
    want = {("a", b"\xff", 1), ("b", b"new", 3), ("c", b"c", 1)}
    assert land(("a", 0, b"older"), ("a", 1, b"\xff\xff"), ("b", 2, b"new"), ("c", 0, b"c")) == want
    before = _files(tmp_path)
    assert land(("c", 1, b"c2")) == want - {("c", b"c", 1)} | {("c", b"c2", 2)}
    new = [f for f in _files(tmp_path) - before if "/v0" not in f]
    assert len(new) == 2  # the one file's row and its index entry
    before = _files(tmp_path)
    land(("c", 1, b"c2"))
    assert not [f for f in _files(tmp_path) - before if "content" in spark.read.parquet(f).columns]
    store.compact()
    assert {(r.path, bytes(r.content)) for r in store.read().collect()} == {("a", b"\xff"), ("b", b"new"), ("c", b"c2")}
    assert land(("a", 5, b"")) == {("a", b"", 0), ("b", b"new", 3), ("c", b"c2", 2)}


def test_an_update_writes_only_the_years_that_change(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))

    def merge(*rows):
        found = upsert_parts(wh, "gold", spark.createDataFrame(rows, "enterprise string, year int, x double"),
                             ["enterprise", "year"], "year")
        return {tuple(r) for r in found.collect()}

    first = [("a", 2020, 1.0), ("a", 2021, 2.0), ("b", 2021, 3.0)]
    assert merge(*first) == set(first)
    before = _files(tmp_path)
    assert merge(("a", 2020, 1.0), ("b", 2021, 4.0)) == {("a", 2020, 1.0), ("a", 2021, 2.0), ("b", 2021, 4.0)}
    new = [f for f in _files(tmp_path) - before if "/parts/" in f]
    assert new and all("part=2021" in f for f in new)
    before = _files(tmp_path)
    merge(("a", 2020, 1.0))
    assert _files(tmp_path) == before
    with pytest.raises(ValueError, match="repeated key"):
        merge(("c", 2020, 1.0), ("c", 2020, 2.0))


def test_claims_start_over_after_seeding(spark, made_up, monkeypatch):
    wh = Warehouse.for_data(spark, made_up)
    wh.write(spark.createDataFrame([("0200.000.001", "done", None, 3)], LEDGER), "ledger")
    chosen = spark.createDataFrame([("0200.000.001",), ("0200.000.002",)], "EnterpriseNumber string")
    monkeypatch.setattr(register, "cohort", lambda *_: chosen)
    assert {r.Status for r in register.cohort_ledger_seed(spark, made_up).collect()} == {"pending"}
    claimed = filings.ledger_claim(spark, made_up, 4, stored=True).collect()
    assert sorted((r.EnterpriseNumber, r.claimed) for r in claimed) == [("0200.000.001", True), ("0200.000.002", True)]


def test_numbers_json_lacks_become_null_at_any_depth(spark):
    nan, inf = float("nan"), float("inf")
    df = spark.createDataFrame([(nan, {"y": (inf, [1.0, -inf, None])}, [[nan, 2.0]], None)],
                               "a double, b map<string, struct<c: float, d: array<double>>>, e array<array<double>>, f string")
    assert json.loads(df.select(to_json_text(df, df.columns)).first()[0]) == {
        "a": None, "b": {"y": {"c": None, "d": [1.0, None, None]}}, "e": [[None, 2.0]], "f": None}


def test_claims_follow_each_other(spark, made_up):
    wh = Warehouse.for_data(spark, made_up)
    rows = [(f"c{i}", "pending" if i % 3 else "done", None, 0) for i in range(10)]
    ledger = spark.createDataFrame(rows, LEDGER)
    wh.write(ledger, "ledger")
    claims = [sorted(r.EnterpriseNumber for r in filings.ledger_claim(spark, made_up, 4, stored=True).collect()
                     if r.claimed) for _ in range(3)]
    assert claims == [["c1", "c2", "c4", "c5"], ["c7", "c8"], []]
    handed = {r.EnterpriseNumber: (r.Status, r.claim_no) for r in G.hand_out(ledger, 4).collect()}
    assert {k: n for k, (_, n) in handed.items() if n} == {"c1": 1, "c2": 1, "c4": 1, "c5": 1, "c7": 2, "c8": 2}
    assert {s for s, _ in handed.values()} == {"running", "done"}


def test_repeated_update_keys_are_refused(spark, made_up):
    wh = Warehouse.for_data(spark, made_up)
    with pytest.raises(ValueError, match="repeated key"):
        upsert(wh, "things", spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string"), ["k"])
    upsert(wh, "things", spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), ["k"])
    merged = upsert(wh, "things", spark.createDataFrame([(2, "c")], "k int, v string"), ["k"])
    assert {tuple(r) for r in merged.collect()} == {(1, "a"), (2, "c")}
    with pytest.raises(ValueError, match="repeated key"):
        upsert(wh, "things", spark.createDataFrame([(3, "x"), (3, "y")], "k int, v string"), ["k"])


def test_extract_keeps_odd_text_and_empty_tables(spark, tmp_path):
    # made-up values with everything that CSV treats specially
    values = ['a,b', 'say "x"', '"', 'back\\slash', '\\"', 'two\nlines', 'two\r\nlines', ' padded ', '007', 'é ']
    df = spark.createDataFrame([(v, str(i)) for i, v in enumerate(values)], "v string, line_no string")
    write_extract_csv(df, str(tmp_path / "t"))
    back = read_extract_csv(spark, str(tmp_path / "t"), True, df.columns)
    assert {tuple(r) for r in back.collect()} == {(v, str(i)) for i, v in enumerate(values)}
    empty = [tuple(r) for r in column_profile(df.limit(0)).collect()]
    assert sorted(empty) == [("line_no", 0, 0, 0, None, None), ("v", 0, 0, 0, None, None)]
