"""Job functions of the streaming pipeline over the stored raw tables.

Each job reads a raw table as a stream, runs it to completion with an
``availableNow`` trigger and a fresh checkpoint, and returns the served
result.  Restarting a job with the same checkpoint and state folders
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans.state import current_transactions_from
from ledgerflow.session import new_work_dir, store_table
from ledgerflow.sources.tables import read_table, table_path
from ledgerflow.streaming import state as st
from ledgerflow.streaming.landing import land_change_topics, landed_records
from ledgerflow.streaming.pipeline import topics_to_current_state


def stream_current_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions kept by a stream over the raw change table."""
    root = new_work_dir(spark, "stream_current_transactions")
    state = st.stream_current_transactions(
        spark, st.table_stream(spark, table_path(data_dir, "cdc_events")), f"{root}/state", f"{root}/checkpoint")
    return state.read()


def stream_current_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live accounts served from streamed account state."""
    root = new_work_dir(spark, "stream_current_accounts")
    state = st.stream_current_accounts(
        spark, st.table_stream(spark, table_path(data_dir, "cdc_events")), f"{root}/state", f"{root}/checkpoint")
    return st.served_accounts(state.read())


def stream_account_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account history maintained by a stream."""
    root = new_work_dir(spark, "stream_account_history")
    state = st.stream_account_history(
        spark, st.table_stream(spark, table_path(data_dir, "cdc_events")), f"{root}/state", f"{root}/checkpoint")
    return st.served_history(state.read())


def hourly_change_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly change counts kept by a stream over the raw change table."""
    root = new_work_dir(spark, "hourly_change_counts")
    state = st.hourly_change_counts(
        spark, st.table_stream(spark, table_path(data_dir, "cdc_events")), f"{root}/state", f"{root}/checkpoint")
    return st.counts_view(state.read())


def land_change_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land broker change records as hourly JSON-lines files and return
    the landed rows with their broker coordinates."""
    root = new_work_dir(spark, "land_change_topics")
    records = st.table_stream(spark, table_path(data_dir, "topic_records"))
    land_change_topics(spark, records, f"{root}/landing", f"{root}/checkpoint")
    return landed_records(spark, read_table(spark, data_dir, "topic_records"), f"{root}/landing")


def stream_topics_to_current_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records landed, loaded, staged and merged into the current
    transactions rebuilt from the raw change table."""
    root = new_work_dir(spark, "stream_topics_to_current_state")
    initial = store_table(spark, current_transactions_from(spark, data_dir), "current_transactions")
    records = st.table_stream(spark, table_path(data_dir, "topic_records"))
    return topics_to_current_state(spark, records, initial, root)
