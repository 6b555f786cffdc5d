"""Account history: log-based SCD2, polling SCD2, point-in-time views and
the as-of enrichment of transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import first_run_after, utc_wallclock
from ledgerflow.operators.asof import asof_join
from ledgerflow.operators.scd2 import poll_snapshot_rows, scd2_from_changes
from ledgerflow.plans.staging import STAGED_ACCOUNTS_SQL, sql_with, stage_account_changes
from ledgerflow.operators.latest import latest_per_run
from ledgerflow.operators.ordered import neighbour_values
from ledgerflow.plans.state import LOG_ORDER, current_transactions_from, live_transactions
from ledgerflow.schemas import ACCOUNT_HISTORY_COLUMNS, CURRENT_ACCOUNT_COLUMNS
from ledgerflow.session import new_work_dir, path_exists, store_table
from ledgerflow.sources.tables import read_cdc_events

# Daily polling runs of the account snapshot: 06:00 UTC each day.
POLL_FIRST_RUN = dt.datetime(2026, 2, 1, 6, 0)
POLL_LAST_RUN = dt.datetime(2026, 2, 15, 6, 0)
# Instant of the point-in-time account view.
AS_OF_INSTANT = dt.datetime(2026, 2, 10, 0, 0)

ACCOUNT_VERSION_COLUMNS = ["account_id", "customer_name", "email", "country", "tier", "status", "created_at"]


def account_history_from_log(account_changes: DataFrame) -> DataFrame:
    """Every committed account version from staged account changes."""
    h = scd2_from_changes(
        account_changes, "account_id", "cdc_lsn", "cdc_source_ts", ACCOUNT_VERSION_COLUMNS
    )
    return h.withColumnRenamed("version_key", "account_version_key").select(*ACCOUNT_HISTORY_COLUMNS)


def accounts_as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """Per account, the version in force at ``instant`` (highest LSN among
    versions whose interval holds it); accounts with none have no row."""
    t = utc_wallclock(instant)
    in_force = history.where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )
    w = Window.partitionBy("account_id").orderBy(F.col("cdc_lsn").desc_nulls_last())
    return (
        in_force.withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .select("account_id", "account_version_key", "customer_name", "email", "country",
                "tier", "status", "valid_from", "valid_to")
    )


def polling_runs(first: dt.datetime = POLL_FIRST_RUN, last: dt.datetime = POLL_LAST_RUN,
                 every: dt.timedelta = dt.timedelta(days=1)) -> list[dt.datetime]:
    runs, r = [], first
    while r <= last:
        runs.append(r)
        r += every
    return runs


def _first_run_seeing(loaded_at: str, runs: list[dt.datetime]):
    """Index of the first run that sees a row (it loaded before the run
    started); runs must be evenly spaced."""
    every = runs[1] - runs[0] if len(runs) > 1 else dt.timedelta(days=1)
    if any(b - a != every for a, b in zip(runs, runs[1:])):
        raise ValueError("polling runs must be evenly spaced")
    return first_run_after(loaded_at, runs[0], every)


def polls_by_run(spark: SparkSession, account_changes: DataFrame, runs: list[dt.datetime],
                 path: str) -> DataFrame:
    """Current accounts as each run would poll them (changes loaded before
    the run), computed in one pass and stored partitioned by run index."""
    polled = latest_per_run(account_changes, ["account_id"], LOG_ORDER, ["loaded_at"],
                            _first_run_seeing("loaded_at", runs), len(runs), "run")
    polled.where(~F.col("is_deleted")).select("run", *CURRENT_ACCOUNT_COLUMNS).write.partitionBy("run").parquet(path)
    return spark.read.parquet(path)


def account_history_by_polling(spark: SparkSession, account_changes: DataFrame,
                               runs: list[dt.datetime]) -> DataFrame:
    """Replay daily polling runs of current accounts into a stored history.

    Run ``R`` polls current accounts over changes loaded before ``R``.
    Each run reads the open versions the previous run stored, and stores
    the versions it closes and the versions left open, in one write; the
    closed versions are never rewritten.  Storing each run also cuts the
    lineage between runs.
    """
    root = new_work_dir(spark, "account_history_by_polling")
    polls = polls_by_run(spark, account_changes, runs, f"{root}/polls")
    poll_cols = CURRENT_ACCOUNT_COLUMNS
    open_now = spark.createDataFrame(
        [], polls.drop("run").withColumn("valid_from", F.col("updated_at")).schema)
    for i, run in enumerate(runs):
        polled = polls.where(F.col("run") == i).select(*poll_cols)
        out = f"{root}/runs/run={i}"
        poll_snapshot_rows(open_now, polled, "account_id", "updated_at", run).write.partitionBy("kind").parquet(out)
        open_schema = open_now.schema
        open_now = (spark.read.schema(open_schema).parquet(f"{out}/kind=open")
                    if path_exists(spark, f"{out}/kind=open") else spark.createDataFrame([], open_schema))
    stored = spark.read.parquet(f"{root}/runs")
    last = len(runs) - 1
    final = stored.where((F.col("kind") == "closed") | (F.col("run") == last))
    return final.select(*poll_cols, "valid_from", "valid_to")


def replay_polling_history(spark: SparkSession, account_changes: DataFrame,
                           runs: list[dt.datetime]) -> DataFrame:
    """The history daily polling would have built over ``runs``, computed
    in one plan instead of one stored run after another (for backfills).

    Per account, the runs form segments of consecutive polls in which it is
    present; the j-th poll that sees an account at run k follows k + 1 - j
    absences, which names its segment.  A segment opens a version at its
    first poll; a later poll opens one when its ``updated_at`` exceeds every
    earlier one of the segment (never after a null first ``updated_at``).
    A version closes at the next opening's ``updated_at``, else at the run
    after the segment's last poll (the absence that ends it), else stays
    open.  Every window shares the account partitioning, and an account has
    at most one row per run, so no account's rows grow with its changes.
    """
    run_times = F.array(*[utc_wallclock(r) for r in runs])
    polls = (latest_per_run(account_changes, ["account_id"], LOG_ORDER, ["loaded_at"],
                            _first_run_seeing("loaded_at", runs), len(runs), "run")
             .where(~F.col("is_deleted")).select("run", *CURRENT_ACCOUNT_COLUMNS)
             .repartition("account_id"))
    by_account = Window.partitionBy("account_id").orderBy("run")
    polls = polls.withColumn("_segment", F.col("run") - F.row_number().over(by_account))
    seg = Window.partitionBy("account_id", "_segment").orderBy("run")
    whole = seg.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scored = polls.select(
        "*",
        F.row_number().over(seg).alias("_pos"),
        F.first("updated_at").over(whole).alias("_first_u"),
        F.max("updated_at").over(seg.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_max"),
        F.max("run").over(whole).alias("_last_run"),
    )
    opens = scored.where(
        (F.col("_pos") == 1)
        | (F.col("_first_u").isNotNull() & F.col("updated_at").isNotNull()
           & (F.col("updated_at") > F.col("_prev_max")))
    )
    ended = F.when(F.col("_last_run") + 1 < len(runs), F.element_at(run_times, F.col("_last_run") + 2))
    return opens.select(
        *CURRENT_ACCOUNT_COLUMNS,
        F.col("updated_at").alias("valid_from"),
        F.coalesce(F.lead("updated_at").over(seg), ended).alias("valid_to"),
    )


def missed_versions(log_history: DataFrame, polled_history: DataFrame) -> DataFrame:
    """Log versions no polling version saw (same account and LSN)."""
    seen = polled_history.select("account_id", "cdc_lsn").distinct()
    return log_history.join(seen, ["account_id", "cdc_lsn"], "left_anti").select(
        "account_version_key", "account_id", "cdc_lsn", "tier", "status", "valid_from", "valid_to"
    )


def field_changes(history: DataFrame) -> DataFrame:
    """Daily counts of changed account attributes between consecutive
    versions (by LSN) of each account."""
    fields = ["customer_name", "email", "country", "tier", "status"]
    versions = history.select("account_id", "valid_from", "cdc_lsn", *fields, F.lit(True).alias("_seen"))
    prev = neighbour_values(versions, "account_id", "cdc_lsn", [*fields, "_seen"], "prev", prefix="_prev_")
    # The first version of an account has no previous one to compare with.
    prev = prev.where(F.col("_prev__seen").isNotNull())
    changed = [
        F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in fields
    ]
    names = F.filter(F.array(*changed), lambda x: x.isNotNull())
    labelled = prev.select(
        "account_id",
        F.to_date("valid_from").alias("change_date"),
        F.explode(F.when(F.size(names) > 0, names).otherwise(F.array(F.lit("none")))).alias("field_name"),
    )
    return labelled.groupBy("change_date", "field_name").agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct("account_id").alias("accounts"),
    )


def transactions_with_account_version(transactions: DataFrame, history: DataFrame) -> DataFrame:
    """Each live transaction with the account version in force when it was
    created (as-of join on account_id and created_at)."""
    live = live_transactions(transactions).select(
        "transaction_id", "account_id", "created_at", "amount", "currency", "status"
    )
    versions = history.select(
        "account_id", "valid_from", "valid_to", "cdc_lsn", "account_version_key", "tier",
        F.col("status").alias("account_status"),
    )
    return asof_join(
        live, versions, "account_id", "transaction_id", "created_at",
        ["account_version_key", "tier", "account_status"],
    )


def inactive_account_transactions(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("account_status").isin("frozen", "closed")).select(
        "transaction_id", "account_id", "created_at", "amount", "currency", "status",
        "account_status", "account_version_key",
    )


# Job functions --------------------------------------------------------------

def account_history_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_history_from_log(stage_account_changes(read_cdc_events(spark, data_dir)))


def account_history_from_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-based account history, stored."""
    return store_table(spark, account_history_from(spark, data_dir), "account_history_from_log")


def accounts_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts as they were at 2026-02-10 00:00 UTC."""
    return accounts_as_of(account_history_from(spark, data_dir), AS_OF_INSTANT)


def account_history_by_polling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily polling history from 2026-02-01 through 2026-02-15."""
    # Stage once; every run filters the stored staged rows by load time.
    changes = store_table(spark, stage_account_changes(read_cdc_events(spark, data_dir)),
                          "staged_account_changes")
    return account_history_by_polling(spark, changes, polling_runs())


def polling_missed_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log versions that daily polling never saw."""
    changes = stage_account_changes(read_cdc_events(spark, data_dir))
    return missed_versions(account_history_from_log(changes),
                           replay_polling_history(spark, changes, polling_runs()))


def account_field_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of changed account attributes."""
    return field_changes(account_history_from(spark, data_dir))


def transactions_with_account_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live transactions with the account version in force at creation.

    The current transactions are stored once first, so that the search for
    hot accounts and the join do not parse the raw changes twice."""
    txns = store_table(spark, current_transactions_from(spark, data_dir), "current_transactions")
    return transactions_with_account_version(txns, account_history_from(spark, data_dir))


def transactions_on_inactive_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live transactions created while their account was frozen or closed."""
    return inactive_account_transactions(transactions_with_account_version_job(spark, data_dir))


# Reference SQL (DuckDB) ----------------------------------------------------


def sql_polling_history(first_run: str = "2026-02-01 06:00:00", runs: int = 15,
                        source: str = "staged_accounts") -> list[tuple[str, str]]:
    """Polling history over ``runs`` daily runs, stated without iteration.

    Per account, runs split into segments of consecutive polls in which it
    is present.  A segment opens a version at its first poll; a later poll
    opens one when its updated_at exceeds every earlier one in the segment
    (never after a null first updated_at).  A version closes at the next
    opening's updated_at, else at the run time of the absence that ends
    its segment, else stays open."""
    return [
        ("runs", f"""
SELECT k, TIMESTAMP '{first_run}' + k * INTERVAL 1 DAY AS run_ts
FROM range(0, {runs}) t(k)"""),
        ("polls", f"""
SELECT * FROM (
  SELECT r.k, s.*, row_number() OVER (PARTITION BY r.k, s.account_id ORDER BY s.cdc_lsn DESC NULLS LAST,
      s.file_name DESC NULLS LAST, s.file_row_number DESC NULLS LAST, s.loaded_at ASC NULLS LAST) AS rn
  FROM runs r JOIN {source} s ON s.loaded_at < timezone('UTC', r.run_ts))
WHERE rn = 1 AND NOT is_deleted"""),
        ("grid", """
SELECT a.account_id, r.k, r.run_ts
FROM (SELECT DISTINCT account_id FROM polls) a JOIN runs r ON true"""),
        ("seq", """
SELECT g.account_id, g.k, g.run_ts, p.k IS NOT NULL AS present,
       p.customer_name, p.email, p.country, p.tier, p.status, p.created_at, p.updated_at, p.cdc_lsn,
       sum(CASE WHEN p.k IS NULL THEN 1 ELSE 0 END)
         OVER (PARTITION BY g.account_id ORDER BY g.k ROWS UNBOUNDED PRECEDING) AS absences
FROM grid g LEFT JOIN polls p ON p.k = g.k AND p.account_id IS NOT DISTINCT FROM g.account_id"""),
        ("present", """
SELECT *, row_number() OVER w AS pos, first_value(updated_at) OVER w AS first_u,
       max(updated_at) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
FROM seq WHERE present
WINDOW w AS (PARTITION BY account_id, absences ORDER BY k)"""),
        ("opens", """
SELECT *, lead(updated_at) OVER (PARTITION BY account_id, absences ORDER BY k) AS next_open
FROM present
WHERE pos = 1 OR (first_u IS NOT NULL AND updated_at IS NOT NULL AND updated_at > prev_max)"""),
        ("ends", """
SELECT account_id, absences - 1 AS segment, run_ts AS end_ts FROM seq WHERE NOT present"""),
        ("polling_history", """
SELECT o.account_id, o.customer_name, o.email, o.country, o.tier, o.status, o.created_at, o.updated_at,
       o.cdc_lsn, o.updated_at AS valid_from, coalesce(o.next_open, e.end_ts) AS valid_to
FROM opens o LEFT JOIN ends e
  ON e.account_id IS NOT DISTINCT FROM o.account_id AND e.segment = o.absences"""),
    ]


ACCOUNT_HISTORY_BY_POLLING_SQL = sql_with(
    [("staged_accounts", STAGED_ACCOUNTS_SQL), *sql_polling_history()], "SELECT * FROM polling_history")
