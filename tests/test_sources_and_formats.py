"""Round trips through the file readers and the display formats."""

import os
import tempfile

from pyspark.sql import functions as F

from corpdata.functions.display import cell, money, percent
from corpdata.functions.links import register_link
from corpdata.functions.numbers import digits, dotted
from corpdata.operators.register import null_tokens, read_extract_csv
from corpdata.sources.files import append_table, read_filing_csv, read_written_csv, write_files


def test_register_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="extract-")
    path = os.path.join(folder, "enterprise.csv")
    # Made-up register extract for the test, with missing tokens and doubled quotes.
    with open(path, "w", encoding="utf-8") as f:
        f.write('EnterpriseNumber,Status,JuridicalForm,StartDate\n')
        f.write('0200.000.001,AC,014,09-08-1960\n')
        f.write('0200.000.002,NA,,"31-02-2020"\n')
        f.write('0200.000.003,"A ""quoted"" status",N/A,None\n')
    df = null_tokens(read_extract_csv(spark, path)).orderBy("line_no").collect()
    assert [r.EnterpriseNumber for r in df] == ["0200.000.001", "0200.000.002", "0200.000.003"]
    assert df[0].JuridicalForm == "014"
    assert df[1].Status is None and df[1].JuridicalForm is None
    assert df[2].Status == 'A "quoted" status' and df[2].JuridicalForm is None
    assert df[2].StartDate is None


def test_filing_csv_round_trip(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    folder = os.path.join(root, "csv", "0200000001")
    os.makedirs(folder)
    # Made-up account file for the test.
    with open(os.path.join(folder, "2023_REF-1.csv"), "w", encoding="utf-8") as f:
        f.write("Rubric,Amount\nEntity name,ACME SA\n70,1000\n60,\"400,50\"\n70,1200\n")
    rows = read_filing_csv(spark, root).orderBy("line_no").collect()
    assert [(r.line_no, r.code, r.value) for r in rows] == [
        (0, "Rubric", "Amount"), (1, "Entity name", "ACME SA"), (2, "70", "1000"),
        (3, "60", "400,50"), (4, "70", "1200")]
    assert {r.enterprise_number for r in rows} == {"0200000001"}
    assert {r.file_name for r in rows} == {"2023_REF-1.csv"}
    assert all(r.landed_at is not None for r in rows)


def test_written_files_are_read_by_their_names(spark, tmp_path):
    # made-up account files; the last isn't where account files land
    bodies = {"csv/0200000001/2023_A 1.csv": b'70,1000\r\n60,"400,50"\n\n \t\n"say ""x""",back\\slash,more\n71\n54,""',
              "csv/0200000002/2022_B.csv": "\ufeff70,\u00e9\r71,2".encode(), "csv/0200000003/2022_C.csv": b"", "other/2022_D.csv": b"70,1"}
    files = spark.createDataFrame([(p, bytearray(b)) for p, b in bodies.items()], "path string, content binary")
    names = [r.path for r in write_files(files, str(tmp_path)).collect()]
    assert sorted(names) == sorted(bodies)
    columns = ["enterprise_number", "code", "value"]
    rows = read_written_csv(spark.createDataFrame([(n,) for n in names], "path string"), str(tmp_path)).select(*columns).collect()
    assert len(rows) == 7 and sorted(map(str, rows)) == sorted(map(str, read_filing_csv(spark, str(tmp_path)).select(*columns).collect()))


def test_append_writes_nothing_for_empty_input(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="append-"), "t")
    empty = spark.createDataFrame([], "a int")
    assert append_table(empty, path) is False
    assert not os.path.exists(path)
    assert append_table(spark.createDataFrame([(1,)], "a int"), path) is True
    assert append_table(spark.createDataFrame([(2,)], "a int"), path) is True
    assert sorted(r.a for r in spark.read.parquet(path).collect()) == [1, 2]


def test_display_formats(spark):
    df = spark.createDataFrame([(2e9,), (1234567.0,), (-2500.0,), (12.5,), (None,), (2.675,)],
                               "x double")
    got = [r[0] for r in df.select(money("x")).collect()]
    assert got == ["2.00 Md", "1.23 M", "-2.50 k", "12,50", "-", "2,68"]
    assert df.select(percent(F.lit(20.0))).first()[0] == "20.0 %"
    cells = spark.createDataFrame([(1234567.891,), (1234.5,), (12.0,), (None,), (-0.5,)], "x double")
    assert [r[0] for r in cells.select(cell("x")).collect()] == [
        "1 234 567,89", "1 234,5", "12", None, "-0,5"]


def test_number_formats_and_link(spark):
    df = spark.createDataFrame([("BE 0200.000.001",)], "n string")
    r = df.select(digits("n").alias("d"), dotted("n").alias("o"),
                  register_link(digits("n"), "https://register.example/sheet?number=")
                  .alias("l")).first()
    assert (r.d, r.o) == ("0200000001", "0200.000.001")
    assert r.l == "https://register.example/sheet?number=0200000001"
