"""Replays of daily runs against one run at a time, and current state against
plain Python over the raw documents."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import first_run_after
from ledgerflow.operators.latest import latest_by_key, latest_per_run
from ledgerflow.plans.daily import break_aging, loaded_before, run_time
from ledgerflow.plans.merging import merge_transactions_incremental_job, merge_with_new_columns_job
from ledgerflow.plans.reports import account_transaction_summary_job
from ledgerflow.plans.staging import stage_settlements, stage_transaction_changes
from ledgerflow.plans.state import LOG_ORDER, current_accounts_job, current_transactions
from ledgerflow.sources.tables import read_cdc_events
from tests.conftest import data_root
from tests.oracle import spark_rows

FIRST, LAST = dt.date(2026, 2, 1), dt.date(2026, 2, 15)


def rows_of(df):
    return sorted(map(str, spark_rows(df)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_carried_winners_equal_a_ranking_in_each_run(spark, folder):
    changes = stage_transaction_changes(read_cdc_events(spark, os.path.join(data_root(), folder)))
    seen_from = first_run_after("loaded_at", run_time(FIRST), dt.timedelta(days=3))
    carried = latest_per_run(changes, ["transaction_id"], LOG_ORDER, ["loaded_at"], seen_from, 5, "run").cache()
    for run in range(5):
        seen = loaded_before(changes, run_time(FIRST + dt.timedelta(days=3 * run)))
        assert rows_of(carried.where(F.col("run") == run).drop("run")) == rows_of(
            latest_by_key(seen, ["transaction_id"], LOG_ORDER, ["loaded_at"]))


def test_a_break_that_returns_starts_a_new_row(spark):
    days = [(1, "a", "X", True), (2, "a", "X", True), (4, "a", "X", True), (4, None, "X", True), (5, None, "X", True), (3, "a", "Y", True), (5, "a", "OK", False)]
    runs = spark.createDataFrame([(dt.date(2026, 2, d), i, t, b, dt.date(2026, 1, 1), d) for d, i, t, b in days],
                                 "run_date date, transaction_id string, break_type string, is_break boolean, business_date date, amount_at_risk int")
    found = {(r.transaction_id, r.break_type, r.first_run.day, r.last_run.day, r.days_open, r.is_open, r.amount_at_risk)
             for r in break_aging(runs, dt.date(2026, 2, 5)).collect()}
    assert found == {("a", "X", 1, 2, 2, False, 2), ("a", "X", 4, 4, 1, False, 4), ("a", "Y", 3, 3, 1, False, 3), (None, "X", 4, 5, 2, True, 5)}


# Plain Python over the raw documents

def documents(spark, data_dir, topic):
    """Every delivered document of a topic with its place in the log order."""
    for row in read_cdc_events(spark, data_dir).withColumn("at", F.unix_micros("loaded_at")).collect():
        if f"{topic}/" in row.file_name:
            doc = json.loads(row.record)
            lsn = doc.get("__lsn")
            yield doc, (lsn is not None, lsn or 0, row.file_name, row.file_row_number, -row.at), row.at


def winners(found, key):
    best = {}
    for doc, place, at in found:
        if doc.get(key) not in best or place > best[doc.get(key)][1]:
            best[doc.get(key)] = doc, place, at
    return best


def deleted(doc):
    return str(doc.get("__deleted")).lower() == "true"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_accounts_and_their_transactions(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    accounts = {i: doc for i, (doc, _, _) in winners(documents(spark, data_dir, "payments.public.accounts"), "account_id").items() if not deleted(doc)}
    found = {row.account_id: (row.customer_name, row.email, row.tier, row.status, row.cdc_lsn) for row in current_accounts_job(spark, data_dir).collect()}
    assert found == {i: (d.get("customer_name"), d.get("email"), d.get("tier"), d.get("status"), d.get("__lsn")) for i, d in accounts.items()}
    totals = defaultdict(lambda: [0, 0, 0])
    for doc, _, _ in winners(documents(spark, data_dir, "payments.public.transactions"), "transaction_id").values():
        if not deleted(doc):
            mine, cents = totals[doc.get("account_id")], round(100 * float(doc.get("amount") or 0))
            mine[0] += 1
            mine[1] += cents * (doc.get("status") == "succeeded")
            mine[2] += cents * (doc.get("status") == "refunded")
    summary = {row.account_id: row for row in account_transaction_summary_job(spark, data_dir).where("account_id IS NOT NULL").collect()}
    assert summary.keys() == {i for i in {*totals, *accounts} if i is not None}
    for i, row in summary.items():
        assert [row.transactions, round(100 * row.succeeded_amount), round(100 * row.refunded_amount)] == totals[i]
        assert (row.tier, row.status) == ((accounts[i].get("tier"), accounts[i].get("status")) if i in accounts else (None, None))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,cutoff", [(merge_transactions_incremental_job, dt.datetime(2026, 2, 8)), (merge_with_new_columns_job, dt.datetime(2026, 2, 9))])
def test_incremental_merges(spark, folder, job, cutoff):
    data_dir = os.path.join(data_root(), folder)
    found = list(documents(spark, data_dir, "payments.public.transactions"))
    cut = int(cutoff.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    stored = winners([x for x in found if x[2] < cut], "transaction_id")
    mark = max(at for _, _, at in stored.values()) - 3_600_000_000
    expected = {i: (*x, False) for i, x in stored.items()}
    for i, new in winners([x for x in found if x[2] > mark], "transaction_id").items():
        if i not in stored or new[1][:2] > stored[i][1][:2]:
            expected[i] = (*new, True)
    merged = job(spark, data_dir).withColumn("at", F.unix_micros("_loaded_at")).collect()
    assert {(r.transaction_id, r.status, r.cdc_lsn, r.is_deleted, r.at) for r in merged} == {
        (i, doc.get("status"), doc.get("__lsn"), deleted(doc), at) for i, (doc, _, at, _) in expected.items()}
    assert len(merged) == len(expected)
    if job is merge_with_new_columns_job:
        assert {r.transaction_id: r.channel for r in merged} == {
            i: doc.get("channel") if is_new else None for i, (doc, _, _, is_new) in expected.items()}
