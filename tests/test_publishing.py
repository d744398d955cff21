"""Published tables stay readable while other sessions publish them again."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
from decimal import Decimal

from mercato.jobs import cleaning, sales
from mercato.session import output_path
from mercato.sources.publish import latest_version, publish, read_published
from mercato.streaming import ingest

OTHER_SESSION = """
import sys
from mercato.session import build_session
from mercato.sources.publish import publish
spark = build_session("local[1]", 1, extra={"spark.sql.warehouse.dir": sys.argv[1]})
publish(spark, spark.range(5), sys.argv[2], "silver", "numbers")
spark.stop()
"""


def test_a_second_process_can_republish_a_table_that_is_being_read(spark, tmp_path):
    root = str(tmp_path)
    first = publish(spark, spark.range(100), root, "silver", "numbers")
    subprocess.run([sys.executable, "-c", OTHER_SESSION, spark.conf.get("spark.sql.warehouse.dir"), root],
                   check=True, capture_output=True, timeout=300)
    assert first.count() == 100
    assert read_published(spark, root, "silver", "numbers").count() == 5


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    path = output_path(spark, str(tmp_path), "silver", "t")
    publish(spark, spark.range(3), str(tmp_path), "silver", "t")
    done = latest_version(spark, path)
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.range(9).write.parquet(f"{path}/v99999999999999999999-unfinished")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert latest_version(spark, path) == done


def _tx(spark, rows):
    # Invented ledger rows: (id, amount).
    day, loaded = dt.date(2020, 5, 1), dt.datetime(2020, 5, 2)
    return spark.createDataFrame([(i, day, "Sale", Decimal(a), "Card", "Ann", "North", "A", "f", loaded)
                                  for i, a in rows], ingest.landing_schema())


def test_cleaning_again_picks_up_new_data(spark, tmp_path):
    root = str(tmp_path)
    landed = f"{root}/financial_transactions.parquet"
    _tx(spark, [("T1", 5)]).write.parquet(landed)
    assert cleaning.clean_transactions(spark, root).count() == 1
    assert sales.sales_overview(spark, root).first()["total_revenue"] == 5
    _tx(spark, [("T2", 7)]).write.mode("append").parquet(landed)
    assert cleaning.clean_transactions(spark, root).count() == 2
    assert sales.sales_overview(spark, root).first()["total_revenue"] == 12


def test_stream_batches_replay_and_compact_without_change(spark, tmp_path):
    state = str(tmp_path / "state")
    first, second = _tx(spark, [("T1", 5), ("T2", 6)]), _tx(spark, [("T1", 9), ("T3", 1)])
    ingest.write_batch(first, 0, state)
    # A stop in the middle of a batch leaves files without the success mark; the replay writes the batch whole.
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        second.limit(1).write.parquet(f"{state}/batches/{1:012d}/v0-stopped")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    ingest.write_batch(second, 1, state)
    ingest.write_batch(second, 1, state)
    want = {("T1", 9), ("T2", 6), ("T3", 1)}

    def got():
        return {(r["transaction_id"], r["amount"]) for r in ingest.silver_transactions(spark, state).collect()}

    assert got() == want
    ingest.compact(spark, state)
    ingest.write_batch(_tx(spark, [("T4", 2)]), 2, state)
    assert got() == want | {("T4", 2)}
    assert ingest.daily_sales(spark, state).first()["sales_count"] == 4
