"""Updating a stored table bucket by bucket."""

from __future__ import annotations

import glob
import tempfile
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerflow.operators.merge import merge_into_table
from ledgerflow.plans import merging
from ledgerflow.plans.staging import stage_transaction_changes
from ledgerflow.plans.state import current_transactions
from ledgerflow.sources.bucketed_table import BucketedTable
from ledgerflow.sources.tables import read_cdc_events
from tests.helpers import change, ms, raw_changes, txn
from tests.oracle import spark_rows


def changes(spark, *rows):
    """Staged changes (transaction, status, log position, load time, deleted)."""
    return stage_transaction_changes(raw_changes(spark, [
        change("transactions", txn(tid, "5.00", status, "2026-02-01T00:00:00Z"), "d" if deleted else "u", lsn,
               ms("2026-02-01 00:00"), loaded, file_no=i, deleted=deleted)
        for i, (tid, status, lsn, loaded, deleted) in enumerate(rows)]))


def test_counts_of_hand_made_runs(spark):
    log = changes(
        spark,
        ("a", "pending", 10, "2026-02-01 01:00", False), ("b", "pending", 11, "2026-02-01 01:00", False),
        (None, "pending", 12, "2026-02-01 01:00", False), ("gone", "pending", 13, "2026-02-01 02:00", True),
        # second run: a moves on, b is replayed, an older change of the deleted one arrives, c is new
        ("a", "succeeded", 20, "2026-02-01 06:00", False), ("b", "pending", 11, "2026-02-01 07:00", False),
        ("gone", "pending", 5, "2026-02-01 08:00", False), ("c", "failed", 21, "2026-02-01 09:00", False),
        (None, "succeeded", 22, "2026-02-02 05:59", True),
        # nothing arrives for the third run; the fourth sees the last change
        ("c", "refunded", 30, "2026-02-03 07:00", False))
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="ledger-"), "transaction_id", buckets=4)
    for _ in range(2):  # a repeated run changes nothing and reports the same
        report = merging.merge_runs_in_place(table, log, merging.FIRST_DAILY_RUN)
        assert [tuple(row)[1:] for row in report.orderBy("run_at").collect()] == [
            (4, 0, 1, 0, 4), (1, 2, 1, 2, 5), (0, 0, 0, 0, 5), (0, 1, 0, 0, 5)]
        assert Counter((row.transaction_id, row.status, row.is_deleted) for row in table.read().collect()) == Counter(
            [("a", "succeeded", False), ("b", "pending", False), ("c", "refunded", False), ("gone", "pending", True), (None, "succeeded", True)])


def test_in_place_merges_equal_the_daily_versions(spark, sf_small, monkeypatch):
    tables = []
    monkeypatch.setattr(merging, "BucketedTable", lambda *args: tables.append(BucketedTable(*args)) or tables[-1])
    report = merging.merge_transactions_in_place_job(spark, sf_small).orderBy("run_at").collect()
    stored = tables[0].read()
    assert sorted(spark_rows(stored), key=str) == sorted(spark_rows(merging.merge_transactions_daily_runs_job(spark, sf_small)), key=str)
    assert sum(row.inserted for row in report) == report[-1].stored_rows == stored.count()
    everything = stage_transaction_changes(read_cdc_events(spark, sf_small))
    again = merging.merge_in_place(tables[0], current_transactions(everything), "all again")
    assert again == {"inserted": 0, "replaced": 0, "deleted": 0, "ignored": stored.count()}


def test_untouched_buckets_keep_their_files_and_old_versions_stay_readable(spark):
    root = tempfile.mkdtemp(prefix="ledger-")
    table = BucketedTable(spark, root, "transaction_id", buckets=8)
    first = changes(spark, *[(f"t{i}", "pending", i, "2026-02-01 01:00", False) for i in range(100)])
    merging.merge_in_place(table, current_transactions(first), "1")
    before = table.version()
    merging.merge_in_place(table, current_transactions(changes(spark, ("t7", "failed", 200, "2026-02-02 01:00", False))), "2")
    after = table.version()
    assert len(before["folders"]) == 8
    assert sum(before["folders"][b] != after["folders"][b] for b in before["folders"]) == 1
    assert table.read(before).where("status = 'failed'").count() == 0
    assert table.read().where("status = 'failed'").count() == 1 and table.read().count() == 100
    assert all(len(glob.glob(f"{root}/{folder}/*.parquet")) == 1 for folder in after["folders"].values())


def test_a_gained_column_is_null_in_rows_left_alone(spark):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="ledger-"), "transaction_id", buckets=4)
    rows = current_transactions(changes(spark, *[(f"t{i}", "pending", i, "2026-02-01 01:00", False) for i in range(9)]))
    merging.merge_in_place(table, rows, "1")
    merging.merge_in_place(table, rows.where("transaction_id = 't3'").withColumns({"cdc_lsn": F.lit(99).cast("long"), "channel": F.lit("web")}), "2")
    assert Counter(row.channel for row in table.read().collect()) == {None: 8, "web": 1}


def test_a_failed_update_leaves_the_table_as_it_was(spark):
    table = BucketedTable(spark, tempfile.mkdtemp(prefix="ledger-"), "id", buckets=2)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    table.update("1", rows, lambda stored, new: new)
    broken = F.when(F.col("id") > 0, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("v"))
    with pytest.raises(Exception, match="made up"):
        table.update("2", rows, lambda stored, new: new.withColumn("v", broken))
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "b")] and list(table.runs()) == ["1"]
    table.update("2", rows.where("id = 2"), lambda stored, new: stored.where("id != 2"))
    assert [tuple(row) for row in table.read().collect()] == [(1, "a")]


def test_formats_without_merge_say_so(spark):
    spark.sql("CREATE SCHEMA IF NOT EXISTS merge_test")
    rows = spark.createDataFrame([(1, 1)], "id long, seq long")
    name = "merge_test.plain"
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, tempfile.mkdtemp(prefix="plain-"), "parquet", schema=rows.schema)
    with pytest.raises(PySparkException, match="(?i)merge into"):
        merge_into_table(name, rows, "id", "seq")
