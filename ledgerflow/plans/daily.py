"""The daily reconciliation run and its replays.

Every run at 06:00 UTC reconciles as of its run date and gates the break
rate of the day before.  The run sees only rows loaded before it starts,
so a replay over past run dates reproduces what each day's run saw.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import first_run_after, runs_after, utc_instant
from ledgerflow.operators.checks import freshness
from ledgerflow.operators.latest import latest_per_run
from ledgerflow.plans.history import polling_runs, replay_polling_history
from ledgerflow.plans.quality import (
    Models,
    accepted_value_violations,
    ledger_value_conservation,
    multiple_current_versions,
    not_null_violations,
    reconciliation_contract_check,
    unique_key_violations,
    unknown_account_references,
)
from ledgerflow.plans.reconciliation import daily_scorecard, reconcile
from ledgerflow.plans.staging import stage_settlements, stage_transaction_changes
from ledgerflow.plans.state import LOG_ORDER, current_transactions, ledger_rows
from ledgerflow.session import new_work_dir
from ledgerflow.sources.sinks import publish
from ledgerflow.sources.tables import read_cdc_events, read_settlements

RUN_DATE = dt.date(2026, 2, 13)
RUN_HOUR = 6
BREAK_RATE_LIMIT = 0.05
# Batch dates the readiness check expects to find loaded.
EXPECTED_BATCHES = (dt.date(2026, 1, 29), dt.date(2026, 2, 14))
# Replayed run dates of the rolling reconciliation.
ROLLING_RUNS = (dt.date(2026, 2, 1), dt.date(2026, 2, 15))
# Consecutive runs compared by break_status_changes.
COMPARED_RUNS = (dt.date(2026, 2, 12), dt.date(2026, 2, 13))
# Freshness limits per raw table: (warn after, error after).
FRESHNESS_LIMITS = {
    "cdc_events": (dt.timedelta(minutes=30), dt.timedelta(hours=2)),
    "settlements": (dt.timedelta(hours=26), dt.timedelta(hours=50)),
}


class GateFailed(RuntimeError):
    """Raised after reporting, when a daily run must end in failure."""


def run_time(run_date: dt.date) -> dt.datetime:
    return dt.datetime.combine(run_date, dt.time(RUN_HOUR))


def loaded_before(df: DataFrame, instant: dt.datetime) -> DataFrame:
    return df.where(F.col("loaded_at") < utc_instant(instant))


def date_range(spark: SparkSession, first: dt.date, last: dt.date, name: str) -> DataFrame:
    """One row per date from ``first`` through ``last``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name))


def source_freshness(raw_changes: DataFrame, raw_settlements: DataFrame, now: dt.datetime) -> DataFrame:
    """Freshness of both raw tables at ``now``."""
    parts = []
    for name, df in (("cdc_events", raw_changes), ("settlements", raw_settlements)):
        warn, err = FRESHNESS_LIMITS[name]
        parts.append(freshness(df, name, "loaded_at", now, warn, err))
    return parts[0].unionByName(parts[1])


def batch_ready(spark: SparkSession, raw_settlements: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Whether each expected batch date has settlement rows loaded."""
    counts = raw_settlements.where(F.col("batch_date").between(first, last)).groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("settlement_rows"))
    dates = date_range(spark, first, last, "batch_date")
    # The date list has one row per day of the window: a proven small side.
    return F.broadcast(dates).join(counts, "batch_date", "left").select(
        "batch_date",
        F.coalesce("settlement_rows", F.lit(0)).cast("bigint").alias("settlement_rows"),
        (F.coalesce("settlement_rows", F.lit(0)) > 0).alias("ready"),
    )


def break_rate_gate(spark: SparkSession, scorecard: DataFrame, batch_date: dt.date,
                    limit: float = BREAK_RATE_LIMIT) -> DataFrame:
    """Exactly one row: the scorecard figures of ``batch_date`` (null when
    it has no row) and whether the run passes (row exists and the rate is
    at most ``limit``)."""
    day = date_range(spark, batch_date, batch_date, "batch_date")
    row = scorecard.where(F.col("business_date") == F.lit(batch_date)).select(
        F.col("business_date").alias("batch_date"), "transactions", "breaks", "break_rate", "amount_at_risk")
    j = F.broadcast(day).join(row, "batch_date", "left")
    return j.select(
        "batch_date", "transactions", "breaks", "break_rate", "amount_at_risk",
        F.coalesce(F.col("break_rate") <= limit, F.lit(False)).alias("passed"),
    )


def enforce_gate(gate: DataFrame) -> dict:
    """Report the gate row and raise :class:`GateFailed` when it failed."""
    row = gate.first().asDict()
    if not row["passed"]:
        raise GateFailed(f"break-rate gate failed: {row}")
    return row


def daily_close(spark: SparkSession, raw_changes: DataFrame, raw_settlements: DataFrame,
                run_date: dt.date = RUN_DATE, publish_dir: str | None = None,
                target: str = "prod") -> DataFrame:
    """Run the daily close and return one status row per step.

    Readiness of yesterday's batch, freshness, the model build (published as
    views and tables), every data check and the break-rate
    gate.  A failed readiness or a freshness error skips every later step.
    Only per-step verdict counts reach the driver.
    """
    now = run_time(run_date)
    batch = run_date - dt.timedelta(days=1)
    changes = loaded_before(raw_changes, now)
    settlements = loaded_before(raw_settlements, now)
    publish_dir = publish_dir or new_work_dir(spark, "daily_close")
    steps: list[tuple[str, str, int]] = []

    ready = batch_ready(spark, settlements, batch, batch).first()["ready"]
    steps.append(("settlement_batch_ready", "pass" if ready else "fail", 0 if ready else 1))

    fresh = source_freshness(changes, settlements, now).collect()
    not_pass = [r for r in fresh if r["status"] != "pass"]
    errors = any(r["status"] == "error" for r in fresh)
    steps.append(("source_freshness", "fail" if errors else ("warn" if not_pass else "pass"), len(not_pass)))

    later = ["build_models", "not_null_violations", "unique_key_violations", "accepted_value_violations",
             "unknown_account_references", "multiple_current_versions", "ledger_value_conservation",
             "reconciliation_contract_check", "break_rate_gate"]
    if not ready or errors:
        steps += [(name, "skipped", 0) for name in later]
        return _step_rows(spark, steps)

    models = Models(changes, settlements, as_of=run_date)
    # Every later step reads the published rows, so the raw changes are parsed once.
    for view in ("stage_account_changes", "stage_transaction_changes", "stage_settlements"):
        models.replace(view, publish(models.observed(view), view, "staging", target, publish_dir, "view"))
    for mart in ("current_accounts", "current_transactions", "account_history_from_log",
                 "reconcile_transactions", "daily_reconciliation_scorecard"):
        models.replace(mart, publish(models.observed(mart), mart, "marts", target, publish_dir))
    runs = [r for r in polling_runs() if r <= now]
    publish(replay_polling_history(spark, models.stage_account_changes, runs),
            "account_history_by_polling", "snapshots", target, publish_dir)
    steps.append(("build_models", "pass", 0))

    def count(df: DataFrame) -> int:
        return df.count()

    checks = [
        ("not_null_violations", count(not_null_violations(models).where(~F.col("passed")))),
        ("unique_key_violations", count(unique_key_violations(models))),
        ("accepted_value_violations", count(accepted_value_violations(models))),
        ("unknown_account_references", count(unknown_account_references(models))),
        ("multiple_current_versions", count(multiple_current_versions(models))),
        ("ledger_value_conservation", count(ledger_value_conservation(models))),
        ("reconciliation_contract_check", count(reconciliation_contract_check(models).where(~F.col("passed")))),
    ]
    steps += [(name, "fail" if n else "pass", n) for name, n in checks]
    gate = break_rate_gate(spark, models.daily_reconciliation_scorecard, batch).first()
    steps.append(("break_rate_gate", "pass" if gate["passed"] else "fail", 0 if gate["passed"] else 1))
    return _step_rows(spark, steps)


def _step_rows(spark: SparkSession, steps: list[tuple[str, str, int]]) -> DataFrame:
    schema = T.StructType([
        T.StructField("seq", T.IntegerType()), T.StructField("step", T.StringType()),
        T.StructField("status", T.StringType()), T.StructField("detail_rows", T.LongType()),
    ])
    return spark.createDataFrame([(i + 1, s, st, n) for i, (s, st, n) in enumerate(steps)], schema)


def run_daily_close(spark: SparkSession, raw_changes: DataFrame, raw_settlements: DataFrame,
                    run_date: dt.date = RUN_DATE) -> DataFrame:
    """The daily close as a job: returns the step report, or raises
    :class:`GateFailed` (after the report is built) when any step failed."""
    report = daily_close(spark, raw_changes, raw_settlements, run_date)
    failed = [r["step"] for r in report.collect() if r["status"] == "fail"]
    if failed:
        raise GateFailed(f"daily close failed at: {', '.join(failed)}")
    return report


def visible_per_run(rows: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each row once per daily run that sees it (loaded before the run
    started at 06:00), tagged with the run date; an ``explode`` of the
    run indices, with no join against the run list."""
    n = (last - first).days + 1
    k = F.explode(runs_after("loaded_at", run_time(first), dt.timedelta(days=1), n))
    return rows.withColumn("_run", k).withColumn("run_date", F.date_add(F.lit(first), F.col("_run"))).drop("_run")


def reconcile_runs(raw_changes: DataFrame, raw_settlements: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The reconciliation of every run date, told apart by ``run_date``.

    A transaction's state is carried from the run that first saw it to the next
    that saw a newer one; all runs are worked in one plan."""
    n = (last - first).days + 1
    first_seen = first_run_after("loaded_at", run_time(first), dt.timedelta(days=1))
    latest = latest_per_run(stage_transaction_changes(raw_changes), ["transaction_id"], LOG_ORDER, ["loaded_at"],
                            first_seen, n, "run")
    txns = ledger_rows(latest.withColumn("run_date", F.date_add(F.lit(first), F.col("run"))), by=["run_date"])
    sets = visible_per_run(stage_settlements(raw_settlements), first, last)
    return reconcile(txns, sets, F.col("run_date"), 1, by=["run_date"])


def break_aging(runs: DataFrame, last: dt.date) -> DataFrame:
    """How long each break stayed open, from reconciliations by ``run_date``.

    One row per unbroken series of run dates that report the same break of a
    transaction; a break that returns, or changes its type, starts a new row."""
    same = ["transaction_id", "break_type"]
    # A break has at most one row per run.
    place = F.row_number().over(Window.partitionBy(*same).orderBy("run_date"))
    breaks = runs.where("is_break").withColumn("series", F.date_sub("run_date", place))
    return breaks.groupBy(*same, "series").agg(
        F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run"),
        F.count(F.lit(1)).alias("days_open"), (F.max("run_date") == F.lit(last)).alias("is_open"),
        F.max_by("business_date", "run_date").alias("business_date"),
        F.max_by("amount_at_risk", "run_date").alias("amount_at_risk")).drop("series")


def rolling_reconciliation(spark: SparkSession, raw_changes: DataFrame, raw_settlements: DataFrame,
                           first: dt.date, last: dt.date) -> DataFrame:
    """Replay the daily close for every run date in one plan."""
    runs = date_range(spark, first, last, "run_date")
    recon = reconcile_runs(raw_changes, raw_settlements, first, last)
    card = daily_scorecard(recon, by=["run_date"]).where(
        F.col("business_date") == F.date_sub("run_date", 1))
    # One row per replayed day: a proven small side.
    out = F.broadcast(runs).join(card, "run_date", "left")
    return out.select(
        "run_date",
        F.date_sub("run_date", 1).alias("batch_date"),
        "transactions", "breaks", "break_rate", "amount_at_risk",
        F.coalesce(F.col("break_rate") <= BREAK_RATE_LIMIT, F.lit(False)).alias("passed"),
    )


def break_status_changes(raw_changes: DataFrame, raw_settlements: DataFrame,
                         before: dt.date, after: dt.date) -> DataFrame:
    """Transactions whose outcome differs between two daily runs."""
    def run(d: dt.date) -> DataFrame:
        t = run_time(d)
        return reconcile(
            current_transactions(stage_transaction_changes(loaded_before(raw_changes, t))),
            stage_settlements(loaded_before(raw_settlements, t)), d, 1,
        ).select("transaction_id", "break_type", "amount_at_risk", "business_date", F.lit(True).alias("_here"))
    a = run(before).select(*[F.col(c).alias(f"a_{c}") for c in
                             ["transaction_id", "break_type", "amount_at_risk", "business_date", "_here"]])
    b = run(after).select(*[F.col(c).alias(f"b_{c}") for c in
                            ["transaction_id", "break_type", "amount_at_risk", "business_date", "_here"]])
    j = a.join(b, F.col("a_transaction_id").eqNullSafe(F.col("b_transaction_id")), "full_outer")
    differs = (
        F.col("a__here").isNull() | F.col("b__here").isNull()
        | ~F.col("a_break_type").eqNullSafe(F.col("b_break_type"))
    )
    return j.where(differs).select(
        F.coalesce("b_transaction_id", "a_transaction_id").alias("transaction_id"),
        F.col("a_break_type").alias("break_type_before"),
        F.col("b_break_type").alias("break_type_after"),
        F.col("a_amount_at_risk").alias("amount_at_risk_before"),
        F.col("b_amount_at_risk").alias("amount_at_risk_after"),
        F.when(F.col("b__here"), F.col("b_business_date")).otherwise(F.col("a_business_date")).alias("business_date"),
    )


# Job functions --------------------------------------------------------------

def source_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness of the raw tables at 2026-02-13 06:00 UTC."""
    return source_freshness(read_cdc_events(spark, data_dir), read_settlements(spark, data_dir),
                            run_time(RUN_DATE))


def settlement_batch_ready_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded settlement rows per expected batch date."""
    return batch_ready(spark, read_settlements(spark, data_dir), *EXPECTED_BATCHES)


def break_rate_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate figures of 2026-02-12 from the scorecard as of 2026-02-13.
    :func:`enforce_gate` turns a failed gate into a failed job."""
    card = Models.from_dir(spark, data_dir, as_of=RUN_DATE).daily_reconciliation_scorecard
    return break_rate_gate(spark, card, RUN_DATE - dt.timedelta(days=1))


def daily_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step report of the daily close run at 2026-02-13 06:00 UTC."""
    return daily_close(spark, read_cdc_events(spark, data_dir), read_settlements(spark, data_dir))


def rolling_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate figures of every daily run from 2026-02-01 through 2026-02-15."""
    return rolling_reconciliation(spark, read_cdc_events(spark, data_dir), read_settlements(spark, data_dir),
                                  *ROLLING_RUNS)


def break_aging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of every break over the daily runs from 2026-02-01 through 2026-02-15."""
    runs = reconcile_runs(read_cdc_events(spark, data_dir), read_settlements(spark, data_dir), *ROLLING_RUNS)
    return break_aging(runs, ROLLING_RUNS[1])


def break_status_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome changes between the runs of 2026-02-12 and 2026-02-13."""
    return break_status_changes(read_cdc_events(spark, data_dir), read_settlements(spark, data_dir),
                                *COMPARED_RUNS)


# Reference SQL (DuckDB) ----------------------------------------------------

SOURCE_FRESHNESS_SQL = """
SELECT source_table, newest_loaded_at,
       floor((epoch_us(TIMESTAMPTZ '2026-02-13 06:00:00+00') - epoch_us(newest_loaded_at)) / 1000000)::BIGINT AS age_seconds,
       CASE WHEN newest_loaded_at IS NULL OR newest_loaded_at < TIMESTAMPTZ '2026-02-13 06:00:00+00' - err THEN 'error'
            WHEN newest_loaded_at < TIMESTAMPTZ '2026-02-13 06:00:00+00' - warn THEN 'warn'
            ELSE 'pass' END AS status
FROM (
  SELECT 'cdc_events' AS source_table, max(loaded_at) AS newest_loaded_at,
         INTERVAL 30 MINUTE AS warn, INTERVAL 2 HOUR AS err
  FROM cdc_events WHERE loaded_at <= TIMESTAMPTZ '2026-02-13 06:00:00+00'
  UNION ALL
  SELECT 'settlements', max(loaded_at), INTERVAL 26 HOUR, INTERVAL 50 HOUR
  FROM settlements WHERE loaded_at <= TIMESTAMPTZ '2026-02-13 06:00:00+00')"""

SETTLEMENT_BATCH_READY_SQL = """
SELECT d.batch_date::DATE AS batch_date, coalesce(c.n, 0)::BIGINT AS settlement_rows, coalesce(c.n, 0) > 0 AS ready
FROM (SELECT unnest(range(DATE '2026-01-29', DATE '2026-02-15', INTERVAL 1 DAY))::DATE AS batch_date) d
LEFT JOIN (SELECT batch_date, count(*) AS n FROM settlements GROUP BY batch_date) c USING (batch_date)"""
