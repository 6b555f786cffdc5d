"""Streaming jobs: many micro-batches, arrival out of order, restarts and
replayed batches all end in the batch result."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from ledgerflow.plans.history import account_history_from_log
from ledgerflow.plans.staging import stage_account_changes, stage_transaction_changes
from ledgerflow.plans.state import current_accounts, current_transactions
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import state as st
from tests.oracle import spark_rows


def rows_of(df, drop=()):
    return sorted(map(str, spark_rows(df.drop(*drop))))


def split_by_load_day(spark, raw, folder, days):
    """Write raw change rows as one file per load day, newest day first,
    so the stream sees later loads before earlier ones."""
    day = F.date_format("loaded_at", "yyyyMMdd")
    for i, d in enumerate(days):
        raw.where(day == d).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_streamed_state_equals_batch_after_restart(spark, sf_small):
    raw = read_table(spark, sf_small, "cdc_events")
    days = sorted({r[0] for r in raw.select(F.date_format("loaded_at", "yyyyMMdd")).distinct().collect()},
                  reverse=True)
    work = tempfile.mkdtemp(prefix="stream-")
    src = f"{work}/src"
    split_by_load_day(spark, raw, src, days[: len(days) // 2])
    schema = raw.schema

    def stream():
        return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
                .option("recursiveFileLookup", "true").parquet(src))

    st.stream_current_transactions(spark, stream(), f"{work}/txn", f"{work}/ck_txn")
    st.stream_current_accounts(spark, stream(), f"{work}/acc", f"{work}/ck_acc")
    st.stream_account_history(spark, stream(), f"{work}/hist", f"{work}/ck_hist")
    # The rest of the files arrive; the same checkpoints resume.
    for i, d in enumerate(days[len(days) // 2:], start=len(days) // 2):
        raw.where(F.date_format("loaded_at", "yyyyMMdd") == d).coalesce(1).write.parquet(f"{src}/part{i:03d}")
    txn = st.stream_current_transactions(spark, stream(), f"{work}/txn", f"{work}/ck_txn")
    acc = st.stream_current_accounts(spark, stream(), f"{work}/acc", f"{work}/ck_acc")
    hist = st.stream_account_history(spark, stream(), f"{work}/hist", f"{work}/ck_hist")
    assert len(txn.runs()) <= len(days)

    expect_txn = current_transactions(stage_transaction_changes(raw))
    assert rows_of(txn.read(), ["_loaded_at"]) == rows_of(expect_txn, ["_loaded_at"])
    assert rows_of(st.served_accounts(acc.read())) == rows_of(current_accounts(stage_account_changes(raw)))
    assert rows_of(st.served_history(hist.read())) == rows_of(account_history_from_log(stage_account_changes(raw)))


def test_hourly_counts_over_many_batches(spark, sf_small):
    raw = read_table(spark, sf_small, "cdc_events")
    work = tempfile.mkdtemp(prefix="counts-")
    for i, part in enumerate(raw.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.write.parquet(f"{work}/src/p{i}")
    stream = (spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(f"{work}/src"))
    state = st.hourly_change_counts(spark, stream, f"{work}/state", f"{work}/ck")
    again = st.hourly_change_counts(spark, stream, f"{work}/state", f"{work}/ck")
    assert again.version() == state.version()
    got = st.counts_view(state.read())
    expect = raw.select(
        F.substring_index("file_name", "/", 1).alias("topic"),
        F.get_json_object("record", "$.__op").alias("op"),
        F.window("loaded_at", "1 hour").start.alias("window_start"),
        F.get_json_object("record", "$.__lsn").alias("lsn"),
    ).groupBy("topic", "op", "window_start").agg(
        F.count(F.lit(1)).alias("change_rows"), F.countDistinct("lsn").alias("distinct_changes"))
    assert rows_of(got.drop("window_end")) == rows_of(expect)


HEADER = "﻿settlement_id,transaction_id,amount,currency,fee,settled_at,batch_date\r\n"
