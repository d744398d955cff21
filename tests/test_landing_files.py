"""CSV and JSON landing files read from disk (all rows here are invented for the tests)."""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import Decimal

import pytest
from mercato.sources import landing as L
from mercato.sources.bronze import TYPED_TABLES, columns, schema
from mercato.sources.publish import export_files, read_csv

D = dt.date

# Per table: a quoted row, its typed values, and a row with a value that does not convert, with the column at fault.
CASES = {
    "financial_transactions": ('T1,2020-01-02,Sale,10.5,Card,"Ann, Bo",North,A1', ["T1", D(2020, 1, 2), "Sale", Decimal("10.50"),
                               "Card", "Ann, Bo", "North", "A1"], "T2,2020-01-02,Sale,ten,Card", "amount"),
    "promotions_data": ('P1,"Toys ""new""",Flash,0.15,01/31/2020,2020-02-03,null', ["P1", 'Toys "new"', "Flash", Decimal("0.15"),
                        D(2020, 1, 31), D(2020, 2, 3), None], "P2,Toys,Flash,0.15,2020-02-31", "start_date"),
    "marketing_campaigns": ('C1,"A, B",Email,Toys,All,2020-01-01,2020-01-09,N,5,70,0.0123', ["C1", "A, B", "Email", "Toys", "All",
                            D(2020, 1, 1), D(2020, 1, 9), "N", Decimal("5.00"), 70, Decimal("0.0123")],
                            "C2,A,Email,Toys,All,,,N,5,7.5", "reach"),
    "customer_demographics": ('7,"Doe, Jo",1990-05-06,Other,N,US,Town,NULL,1000', [7, "Doe, Jo", D(1990, 5, 6), "Other", "N", "US",
                              "Town", None, Decimal("1000.00")], "x7,Jo", "customer_id"),
    "product_reviews": ('1,PRD-1,CUST-7,Jo,5,2020-01-01,Good,"Yes, good"', [1, "PRD-1", "CUST-7", "Jo", 5, D(2020, 1, 1), "Good",
                        "Yes, good"], "2,PRD-1,CUST-7,Jo,5,2020-01-01," + "t" * 201, "review_title"),
    "customer_service_interactions": ('I1,05-Mar-2020,Phone,Bill,"Long, long",12,Open,Yes,4', ["I1", D(2020, 3, 5), "Phone", "Bill",
                                      "Long, long", 12, "Open", "Yes", 4], "I2,2020-01-01,Phone,Bill,x,soon", "duration_minutes"),
    "logistics_and_shipping": ('S1,O1,2020-01-01,2020-01-05,Air,Sent,9.999,N,US,"Fast, Inc"', ["S1", "O1", D(2020, 1, 1), D(2020, 1, 5),
                               "Air", "Sent", Decimal("10.00"), "N", "US", "Fast, Inc"], "S2," + "o" * 51, "order_id"),
}


@pytest.mark.parametrize("table", TYPED_TABLES)
def test_each_typed_table_loads_from_csv(spark, tmp_path, table):
    good, values, bad, fault = CASES[table]
    key = good.split(",")[0]
    (tmp_path / "landing" / table).mkdir(parents=True)
    header = ",".join(columns(table))
    (tmp_path / "landing" / f"{table}.csv").write_text(f"{header}\n{good}\n{bad}\n\n{good},more,fields\n")
    (tmp_path / "landing" / table / "part-2.csv").write_text(f"{header}\r\n{key}\r\n")
    rows = L.load_files(spark, str(tmp_path), table)
    assert [(f.name, f.dataType) for f in rows.schema][2:] == [(f.name, f.dataType) for f in schema(table)]
    short = [values[0]] + [None] * (len(values) - 1)
    assert [list(r) for r in rows.orderBy("source_file", "line_number").collect()] == [
        [f"landing/{table}.csv", 2, *values], [f"landing/{table}.csv", 5, *values], [f"landing/{table}/part-2.csv", 2, *short]]
    rejected = L.rejects(L.read_landing_files(spark, str(tmp_path)), table).collect()
    assert [tuple(r) for r in rejected] == [(f"landing/{table}.csv", 3, bad, fault)]


def test_lines_keep_their_numbers_when_a_file_is_read_in_blocks(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    want = {}
    for name, count in (("a.csv", 3000), ("b.csv", 1), ("c.csv", 777)):
        lines = [f"{name} {i}" + "x" * (i % 50) for i in range(1, count + 1)]
        (tmp_path / "landing" / name).write_text("\n".join(lines) + "\n")
        want |= {(f"landing/{name}", i): line for i, line in enumerate(lines, 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = L.read_landing_files(spark, str(tmp_path))
        assert got.select("line").rdd.getNumPartitions() > 3
        assert {(r["source_file"], r["line_number"]): r["line"] for r in got.collect()} == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_fields_with_line_breaks_across_blocks(spark, tmp_path):
    folder = tmp_path / "landing" / "product_reviews"
    folder.mkdir(parents=True)
    texts = [f'text {i} says "hi", ok' + "\n \n" * (i % 4) + 'x' * (i % 97) + ('\r\nend"' if i % 5 == 0 else "") for i in range(800)]
    header = ",".join(columns("product_reviews"))
    records = [f'{i},PRD-1,,"A\n""B""",5,2020-01-01,,"{t.replace(chr(34), chr(34) * 2)}"' for i, t in enumerate(texts)]
    (folder / "a.csv").write_bytes("\n".join([header, *records]).encode())
    (folder / "b.csv").write_bytes(f'{header}\r\n900,PRD-1,"",NULL,"null",2020-01-01,"",last\r\n901,PRD-2\r\n'.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        got = {r["review_id"]: r for r in L.load_files(spark, str(tmp_path), "product_reviews").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [got[i]["review_text"] for i in range(800)] == texts and got[7]["reviewer_name"] == 'A\n"B"' and len(got) == 802
    assert list(got[900])[3:] == ["PRD-1", None, None, None, D(2020, 1, 1), None, "last"] and got[901]["product_id"] == "PRD-2"
    assert [got[i]["line_number"] for i in range(3)] == [2, 5, 9]


def test_a_table_loads_without_opening_the_files_of_others(spark, tmp_path):
    for table, name in (("promotions_data", "a.csv"), ("product_reviews", "b.csv.gz")):
        (tmp_path / "landing" / table).mkdir(parents=True)
        # Made up for the test: the second file is not the archive that its name says.
        (tmp_path / "landing" / table / name).write_text("promotion_id\nP1\nP2\n")
    assert sorted(r[0] for r in L.load_files(spark, str(tmp_path), "promotions_data").select("promotion_id").collect()) == ["P1", "P2"]


def test_numbering_lines_does_not_shuffle_them(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "promotions_data.csv").write_text("promotion_id\nP1\n")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the files were large
    try:
        lines = L._numbered_lines(spark.read.text(str(tmp_path), recursiveFileLookup=True), "landing")
        plan = lines._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_exported_text_reads_back_unchanged(spark, tmp_path):
    values = ["\tNorth", " x ", 'say "no"', "a,b", "line\nbreak", "cr\r\nlf", "back\\slash", '"', None, "ünï"]
    df = spark.createDataFrame(list(enumerate(values)), "i int, t string")
    files = export_files({"one.csv": df, "empty.csv": df.limit(0)}, str(tmp_path / "out"))
    assert {int(r["i"]): r["t"] for r in read_csv(spark, files["one.csv"]).collect()} == dict(enumerate(values))
    assert read_csv(spark, files["empty.csv"]).columns == ["i", "t"]
    parts = [p.read_text(newline="") for p in (tmp_path / "out").rglob("one.csv/*.csv")]
    records = [r for p in parts for r in list(csv.reader(io.StringIO(p, newline="")))[1:]]
    assert {int(i): t for i, t in records} == {i: v or "" for i, v in enumerate(values)}
