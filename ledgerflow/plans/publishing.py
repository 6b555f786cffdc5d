"""Building all models of a run and publishing them by name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.history import account_history_from_log, polling_runs, replay_polling_history
from ledgerflow.plans.reconciliation import daily_scorecard, reconcile
from ledgerflow.plans.staging import stage_account_changes, stage_settlements, stage_transaction_changes
from ledgerflow.plans.state import current_accounts, current_transactions
from ledgerflow.session import new_work_dir
from ledgerflow.sources.sinks import name_model, schema_name
from ledgerflow.sources.tables import read_cdc_events, read_settlements

# Layer and kind of every published model.
MODELS = {
    "stg_cdc__accounts": ("staging", "view"),
    "stg_cdc__transactions": ("staging", "view"),
    "stg_processor__settlements": ("staging", "view"),
    "int_accounts_current": ("intermediate", "view"),
    "dim_accounts": ("marts", "table"),
    "fct_transactions": ("marts", "table"),
    "fct_reconciliation": ("marts", "table"),
    "rpt_reconciliation_daily": ("marts", "table"),
    "snap_accounts": ("snapshots", "table"),
}
# The prefix of an environment's schemas.
TARGETS = {"prod": "prod", "dev": "dev_local"}


def build_models(spark: SparkSession, raw_changes: DataFrame, raw_settlements: DataFrame, root: str,
                 as_of: dt.date | None = None) -> dict[str, str]:
    """Store every model once below ``root`` and return where each lies.

    Later models read the stored earlier ones.  The reconciliation runs as of
    ``as_of``, or today."""
    paths: dict[str, str] = {}

    def store(name: str, df: DataFrame) -> DataFrame:
        paths[name] = f"{root}/{name}"
        df.write.parquet(paths[name])
        return spark.read.schema(df.schema).parquet(paths[name])

    accounts = store("stg_cdc__accounts", stage_account_changes(raw_changes))
    transactions = store("stg_cdc__transactions", stage_transaction_changes(raw_changes))
    settlements = store("stg_processor__settlements", stage_settlements(raw_settlements))
    store("int_accounts_current", current_accounts(accounts))
    store("dim_accounts", account_history_from_log(accounts))
    ledger = store("fct_transactions", current_transactions(transactions))
    recon = store("fct_reconciliation", reconcile(ledger, settlements, as_of))
    store("rpt_reconciliation_daily", daily_scorecard(recon))
    store("snap_accounts", replay_polling_history(spark, accounts, polling_runs()))
    return paths


def publish_models(spark: SparkSession, paths: dict[str, str], environment: str) -> DataFrame:
    """Publish stored models in one environment and read each by its name.

    One row per model: ``environment``, ``schema_name``, ``model``, ``kind`` and
    ``rows``.  Environments may share files, which are never changed; publishing
    in one doesn't touch the names of another."""
    target, reports = TARGETS[environment], []
    for model, path in paths.items():
        layer, kind = MODELS[model]
        name = name_model(spark, path, model, layer, target, kind)
        reports.append(spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(environment).alias("environment"), F.lit(schema_name(layer, target)).alias("schema_name"),
            F.lit(model).alias("model"), F.lit(kind).alias("kind"), "rows"))
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report


# Job functions --------------------------------------------------------------

def publish_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All models of today's run, published for production and development."""
    paths = build_models(spark, read_cdc_events(spark, data_dir), read_settlements(spark, data_dir),
                         new_work_dir(spark, "publish_models"))
    return publish_models(spark, paths, "prod").unionByName(publish_models(spark, paths, "dev"))
