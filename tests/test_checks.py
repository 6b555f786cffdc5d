"""Every data check reports a planted fault and passes clean input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T
from ledgerflow.plans.daily import batch_ready
from ledgerflow.plans.quality import (
    Models,
    accepted_value_violations,
    ledger_value_conservation,
    multiple_current_versions,
    not_null_violations,
    source_constraint_violations,
    unique_key_violations,
    unknown_account_references,
)
from tests.helpers import account, change, ms, raw_changes, raw_settlements, settlement, txn


def models(spark, extra_changes=(), extra_settlements=()):
    rows = [
        change("accounts", account(1), "c", 1, ms("2026-01-01 00:00"), "2026-01-01 00:01", row_no=1),
        change("transactions", txn("t1", "10.00", "succeeded", "2026-01-08T10:00:00Z"), "c", 10,
               ms("2026-01-08 10:00"), "2026-01-08 10:01", row_no=2),
        *extra_changes,
    ]
    sets = [settlement("s1", "t1", "10.00", "2026-01-08"), *extra_settlements]
    return Models(raw_changes(spark, rows), raw_settlements(spark, sets), as_of=dt.date(2026, 1, 10))


def test_clean_input_passes_every_check(spark):
    m = models(spark)
    assert not_null_violations(m).where(~F.col("passed")).count() == 0
    assert unique_key_violations(m).count() == 0
    assert accepted_value_violations(m).count() == 0
    assert unknown_account_references(m).count() == 0
    assert multiple_current_versions(m).count() == 0
    assert ledger_value_conservation(m).count() == 0
    assert source_constraint_violations(m).count() == 0


def test_planted_faults_are_reported(spark):
    # Made-up faulty rows for the test.
    bad = [
        change("transactions", txn("t2", "-1.00", "lost", "2026-01-08T10:00:00Z", account=999), "x", 20,
               ms("2026-01-08 10:00"), "2026-01-08 10:01", row_no=3),
        change("accounts", {**account(2, tier="gold"), "account_id": None}, "c", 2,
               ms("2026-01-01 00:00"), "2026-01-01 00:01", row_no=4),
    ]
    m = models(spark, bad, [settlement("s1", "t1", "10.00", "2026-01-08")])
    nn = {(r["model"], r["column_name"]): r["null_rows"] for r in not_null_violations(m).collect()}
    assert nn[("stage_account_changes", "account_id")] == 1
    uniq = {(r["model"], r["value"]) for r in unique_key_violations(m).collect()}
    assert ("stage_settlements", "s1") in uniq
    acc = {(r["column_name"], r["value"]) for r in accepted_value_violations(m).collect()}
    assert ("status", "lost") in acc
    assert {r["account_id"] for r in unknown_account_references(m).collect()} == {999}
    rules = {(r["table_name"], r["rule"], r["key_value"]) for r in source_constraint_violations(m).collect()}
    assert ("transactions", "positive:amount", "t2") in rules
    assert ("transactions", "accepted:status", "t2") in rules
    assert ("transactions", "exists:account_id", "t2") in rules
    assert ("accounts", "accepted:tier", None) in rules
    assert ("accounts", "not_null:account_id", None) in rules


def test_two_current_versions_are_reported(spark):
    m = models(spark)
    h = m.account_history_from_log
    m.replace("account_history_from_log", h.unionByName(h.withColumn("cdc_lsn", F.lit(99).cast("bigint"))))
    assert [(r["account_id"], r["current_versions"]) for r in multiple_current_versions(m).collect()] == [(1, 2)]


def test_batch_ready_reports_missing_dates(spark):
    sets = raw_settlements(spark, [settlement("s1", "t1", "1.00", "2026-02-12")])
    got = {r["batch_date"]: r["ready"] for r in batch_ready(spark, sets, dt.date(2026, 2, 11), dt.date(2026, 2, 12)).collect()}
    assert got == {dt.date(2026, 2, 11): False, dt.date(2026, 2, 12): True}
