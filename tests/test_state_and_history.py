"""Current state, history and merge edge cases on hand-made change rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators.merge import lookback_changes, merge_changes
from ledgerflow.plans.history import account_history_by_polling, account_history_from_log, accounts_as_of
from ledgerflow.plans.merging import merge_transactions
from ledgerflow.plans.staging import stage_account_changes, stage_transaction_changes
from ledgerflow.plans.state import current_accounts, current_transactions
from tests.helpers import account, change, ms, raw_changes, ts, txn


def account_log(spark, steps):
    """steps: (lsn, op, tier, source time, loaded at)."""
    rows = [change("accounts", account(1, tier=tier), op, lsn, ms(src), loaded, row_no=i + 1,
                   deleted="true" if op == "d" else "false")
            for i, (lsn, op, tier, src, loaded) in enumerate(steps)]
    return stage_account_changes(raw_changes(spark, rows))


STEPS = [
    (1, "c", "standard", "2026-01-01 00:00", "2026-01-01 00:01"),
    (2, "u", "plus", "2026-01-02 00:00", "2026-01-02 00:01"),
    (2, "u", "plus", "2026-01-02 00:00", "2026-01-02 03:00"),
    (3, "d", "plus", "2026-01-03 00:00", "2026-01-03 00:01"),
]


def test_deleted_account_has_no_current_row_and_two_closed_versions(spark):
    changes = account_log(spark, STEPS)
    assert current_accounts(changes).count() == 0
    hist = account_history_from_log(changes).orderBy("cdc_lsn").collect()
    assert [(r["cdc_lsn"], r["is_current"]) for r in hist] == [(1, False), (2, False)]
    assert hist[1]["valid_to"] == dt.datetime(2026, 1, 3)


def test_reinsert_after_delete_opens_a_new_current_version(spark):
    changes = account_log(spark, STEPS + [(4, "c", "business", "2026-01-04 00:00", "2026-01-04 00:01")])
    hist = account_history_from_log(changes).orderBy("cdc_lsn").collect()
    assert [r["cdc_lsn"] for r in hist] == [1, 2, 4]
    assert [r["is_current"] for r in hist] == [False, False, True]
    cur = current_accounts(changes).collect()
    assert len(cur) == 1 and cur[0]["tier"] == "business"


def test_late_older_change_never_revives_a_delete(spark):
    # The delete loads first; the older update arrives a day later.
    steps = [(1, "c", "standard", "2026-01-01 00:00", "2026-01-01 00:01"),
             (3, "d", "standard", "2026-01-03 00:00", "2026-01-03 00:01"),
             (2, "u", "plus", "2026-01-02 00:00", "2026-01-04 00:00")]
    changes = account_log(spark, steps)
    assert current_accounts(changes).count() == 0
    assert accounts_as_of(account_history_from_log(changes), dt.datetime(2026, 1, 2, 12)).first()["tier"] == "plus"


def test_reversed_interval_is_kept_but_never_in_force(spark):
    steps = [(1, "c", "standard", "2026-01-02 00:00", "2026-01-02 00:01"),
             (2, "u", "plus", "2026-01-01 00:00", "2026-01-02 00:02")]
    hist = account_history_from_log(account_log(spark, steps)).orderBy("cdc_lsn").collect()
    assert hist[0]["valid_from"] > hist[0]["valid_to"]
    assert accounts_as_of(account_history_from_log(account_log(spark, steps)),
                          dt.datetime(2026, 1, 1, 12)).first()["tier"] == "plus"


def txn_changes(spark, steps):
    """steps: (lsn, status, loaded at, row)."""
    rows = [change("transactions", txn("t1", "5.00", status, "2026-01-01T00:00:00Z"), "u", lsn,
                   ms("2026-01-01 00:00"), loaded, row_no=row) for lsn, status, loaded, row in steps]
    return stage_transaction_changes(raw_changes(spark, rows))


def test_merge_replaces_only_on_strictly_greater_lsn(spark):
    stored = current_transactions(txn_changes(spark, [(20, "succeeded", "2026-01-01 10:00", 1)]))
    for lsn, wins in ((10, False), (20, False), (30, True)):
        incoming = txn_changes(spark, [(lsn, "refunded", "2026-01-01 11:00", 2)])
        merged = merge_transactions(stored, incoming).collect()
        assert len(merged) == 1
        assert (merged[0]["status"] == "refunded") is wins


def test_lookback_reads_strictly_after_mark_minus_an_hour(spark):
    stored = current_transactions(txn_changes(spark, [(1, "pending", "2026-01-01 12:00", 1)]))
    incoming = txn_changes(spark, [(2, "succeeded", "2026-01-01 11:00", 2),
                                   (3, "succeeded", "2026-01-01 11:00:01", 3)])
    kept = lookback_changes(incoming, stored, dt.timedelta(hours=1)).collect()
    assert [r["cdc_lsn"] for r in kept] == [3]


def test_empty_target_reads_every_change(spark):
    incoming = txn_changes(spark, [(2, "succeeded", "2020-01-01 11:00", 2)])
    empty = current_transactions(incoming).limit(0)
    assert merge_transactions(empty, incoming).count() == 1
    assert merge_changes(None, incoming, current_transactions, "transaction_id", "cdc_lsn").count() == 1


def test_merge_is_idempotent_and_batches_equal_rebuild(spark):
    steps = [(1, "pending", "2026-01-01 01:00", 1), (3, "refunded", "2026-01-01 02:00", 2),
             (2, "succeeded", "2026-01-01 05:00", 3)]
    changes = txn_changes(spark, steps)
    first = merge_transactions(None, changes.where(F.col("loaded_at") < ts("2026-01-01 01:30")))
    second = merge_transactions(first, changes)
    third = merge_transactions(second, changes)
    rebuilt = current_transactions(changes)
    cols = [c for c in rebuilt.columns if c != "_loaded_at"]
    assert second.select(cols).collect() == rebuilt.select(cols).collect()
    assert third.collect() == second.collect()


def simulate_polling(polls):
    """Brute force: polls is a list (one per run) of {account: updated_at}."""
    open_, closed = {}, []
    for run_no, poll in enumerate(polls):
        for key in list(open_):
            if key not in poll:
                closed.append((key, open_[key], run_no))
                del open_[key]
        for key, u in poll.items():
            if key not in open_:
                open_[key] = u
            elif u > open_[key]:
                closed.append((key, open_[key], u))
                open_[key] = u
    return sorted(closed), sorted(open_.items())


def test_polling_matches_brute_force(spark):
    # Account 1 changes twice between runs (one change lost), account 2 is
    # deleted and re-created, account 3 only updates with an older time.
    runs = [dt.datetime(2026, 1, d, 6) for d in (1, 2, 3, 4)]
    rows = [
        change("accounts", account(1, updated="2025-12-31T00:00:00Z"), "c", 1, ms("2025-12-31 00:00"), "2025-12-31 01:00", row_no=1),
        change("accounts", account(1, "plus", updated="2026-01-01T10:00:00Z"), "u", 2, ms("2026-01-01 10:00"), "2026-01-01 10:01", row_no=2),
        change("accounts", account(1, "business", updated="2026-01-01T11:00:00Z"), "u", 3, ms("2026-01-01 11:00"), "2026-01-01 11:01", row_no=3),
        change("accounts", account(2, updated="2025-12-31T00:00:00Z"), "c", 4, ms("2025-12-31 00:00"), "2025-12-31 01:00", row_no=4),
        change("accounts", account(2, updated="2025-12-31T00:00:00Z"), "d", 5, ms("2026-01-02 00:00"), "2026-01-02 00:01", row_no=5, deleted="true"),
        change("accounts", account(2, updated="2026-01-03T00:00:00Z"), "c", 6, ms("2026-01-03 00:00"), "2026-01-03 00:01", row_no=6),
        change("accounts", account(3, updated="2025-12-31T00:00:00Z"), "c", 7, ms("2025-12-31 00:00"), "2025-12-31 01:00", row_no=7),
        change("accounts", account(3, "plus", updated="2025-12-30T00:00:00Z"), "u", 8, ms("2026-01-02 00:00"), "2026-01-02 00:01", row_no=8),
    ]
    changes = stage_account_changes(raw_changes(spark, rows))
    hist = account_history_by_polling(spark, changes, runs).collect()
    polls = []
    for r in runs:
        cur = current_accounts(changes.where(F.col("loaded_at") < r.replace(tzinfo=dt.timezone.utc))).collect()
        polls.append({c["account_id"]: c["updated_at"] for c in cur})
    closed, open_ = simulate_polling(polls)
    got_closed = sorted((r["account_id"], r["valid_from"], r["valid_to"]) for r in hist if r["valid_to"] is not None)
    got_open = sorted((r["account_id"], r["valid_from"]) for r in hist if r["valid_to"] is None)
    expect_closed = sorted((k, f, runs[t] if isinstance(t, int) else t) for k, f, t in closed)
    assert got_closed == expect_closed
    assert got_open == open_
    tiers = {(r["account_id"], r["valid_to"] is None): r["tier"] for r in hist}
    assert tiers[(3, True)] == "standard"


def test_polling_replay_in_one_plan_equals_stored_runs(spark, sf_small):
    from ledgerflow.plans.history import polling_runs, replay_polling_history
    from ledgerflow.sources.tables import read_cdc_events
    from tests.oracle import spark_rows

    changes = stage_account_changes(read_cdc_events(spark, sf_small))
    stored = account_history_by_polling(spark, changes, polling_runs())
    replayed = replay_polling_history(spark, changes, polling_runs())
    assert sorted(map(str, spark_rows(stored))) == sorted(map(str, spark_rows(replayed)))


def test_salted_asof_join_equals_unsalted(spark, sf_small):
    """Forcing every account with ten or more transactions to be salted
    over seven buckets changes nothing in the result."""
    from ledgerflow.operators.asof import asof_join
    from ledgerflow.plans.history import account_history_from
    from ledgerflow.plans.state import current_transactions_from, live_transactions
    from tests.oracle import spark_rows

    txns = live_transactions(current_transactions_from(spark, sf_small)).select(
        "transaction_id", "account_id", "created_at")
    hist = account_history_from(spark, sf_small).select(
        "account_id", "valid_from", "valid_to", "cdc_lsn", "account_version_key", "tier")
    plain = asof_join(txns, hist, "account_id", "transaction_id", "created_at",
                      ["account_version_key", "tier"], salt_min_rows=10 ** 12)
    salted = asof_join(txns, hist, "account_id", "transaction_id", "created_at",
                       ["account_version_key", "tier"], salt_min_rows=10, salt_buckets=7)
    assert "_salt" not in salted.columns
    assert sorted(map(str, spark_rows(plain))) == sorted(map(str, spark_rows(salted)))
    assert salted.count() == txns.count()


def test_chunked_windows_equal_plain_windows_on_real_changes(spark, sf_small):
    """Treating every account with two or more changes as hot (split into
    three chunks) changes neither the history nor the neighbour values."""
    from pyspark.sql import Window

    from ledgerflow.operators.ordered import later_minimum, neighbour_values
    from ledgerflow.operators.scd2 import scd2_from_changes
    from ledgerflow.operators.skew import hot_keys
    from ledgerflow.plans.history import ACCOUNT_VERSION_COLUMNS
    from ledgerflow.sources.tables import read_cdc_events
    from tests.oracle import spark_rows

    changes = stage_account_changes(read_cdc_events(spark, sf_small))
    hot = hot_keys(changes, "account_id", 2)
    assert hot.count() > 0
    plain = scd2_from_changes(changes, "account_id", "cdc_lsn", "cdc_source_ts", ACCOUNT_VERSION_COLUMNS)
    chunked = scd2_from_changes(changes, "account_id", "cdc_lsn", "cdc_source_ts", ACCOUNT_VERSION_COLUMNS, hot=hot)
    assert sorted(map(str, spark_rows(plain))) == sorted(map(str, spark_rows(chunked)))

    once = changes.groupBy("account_id", "cdc_lsn").agg(F.min("loaded_at").alias("first"))
    w = Window.partitionBy("account_id").orderBy(F.col("cdc_lsn").asc_nulls_last())
    expect = once.select("*", F.lag("first").over(w).alias("prev_first"))
    got = neighbour_values(once, "account_id", "cdc_lsn", ["first"], "prev",
                           hot=hot_keys(once, "account_id", 2), chunks=3)
    assert sorted(map(str, spark_rows(expect))) == sorted(map(str, spark_rows(got)))
    later = Window.partitionBy("account_id").orderBy(F.col("cdc_lsn").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    expect = once.select("*", F.when(F.col("cdc_lsn").isNotNull(), F.min("first").over(later)).alias("m"))
    got = later_minimum(once, "account_id", "cdc_lsn", "first", "m", hot=hot_keys(once, "account_id", 2), chunks=3)
    assert sorted(map(str, spark_rows(expect))) == sorted(map(str, spark_rows(got)))


def test_a_key_with_a_third_of_all_rows_is_split(spark):
    """The same plan serves small and large inputs: a hot key is found and
    split, and rows without a key are joined in several tasks."""
    from ledgerflow.operators.ordered import CHUNK, chunk_hot_keys, neighbour_values
    from ledgerflow.operators.skew import SALT, hot_keys, salt_join_sides

    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id")).alias("k"), F.col("id").alias("at"))
    hot = hot_keys(rows, "k", 500)
    assert [r.k for r in hot.collect()] == [7]
    sizes = [r["count"] for r in chunk_hot_keys(rows, "k", "at", hot, 8).where("k = 7").groupBy(CHUNK).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 200
    follows = {r.at: r.next_at for r in neighbour_values(rows, "k", "at", ["at"], min_rows=500, chunks=8).where("k = 7 AND at != 7").collect()}
    assert all(follows[at] in (at + 3, 7) or at == 2997 for at in follows)
    large, _ = salt_join_sides(rows, rows, "k", "at", hot, 8)
    assert large.where("k IS NULL").select(SALT).distinct().count() == 8


def test_every_key_that_overloads_a_task_is_hot(spark, monkeypatch):
    from ledgerflow.operators import ordered, skew

    rows = spark.createDataFrame([(k, i) for i, k in enumerate([1] * 6 + [2] * 3 + [3] + [None] * 5)], "k int, i int")
    assert {r.k for r in skew.hot_keys(rows, "k", 3).collect()} == {1, 2}
    assert {r.k for r in skew.hot_keys(rows, "k", 4).collect()} == {1}
    # Too many hot keys to broadcast give the same result.
    few = ordered.neighbour_values(rows, "k", "i", ["i"], hot=skew.hot_keys(rows, "k", 3), chunks=2).collect()
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 1)
    many = ordered.neighbour_values(rows, "k", "i", ["i"], hot=skew.hot_keys(rows, "k", 3), chunks=2)
    assert "BroadcastHashJoin" not in many._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(str, many.collect())) == sorted(map(str, few))
