"""Labelled settlement feeds with injected breaks, and scoring of the
reconciliation against them.

Every random draw is a hash of the seed, the transaction id and a purpose
tag, so a feed is repeatable for a seed whatever the partitioning and the
number of executors.  Orphan rows are generated per batch date from a
bounded sequence (0.3% of that date's captured rows).
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import processor_fee
from ledgerflow.plans.reconciliation import reconcile
from ledgerflow.plans.state import CURRENT_TRANSACTIONS_CTES, current_transactions_from, live_transactions
from ledgerflow.plans.staging import sql_with
from ledgerflow.schemas import (
    AMOUNT_MISMATCH,
    DUPLICATE_SETTLEMENT,
    MISSING_SETTLEMENT,
    ORPHAN_SETTLEMENT,
    STATUS_MISMATCH,
)
from ledgerflow.session import new_work_dir, store_table
from ledgerflow.streaming.landing import Files

# Injection rates: per captured row one draw picks at most one break.
RATES = {
    MISSING_SETTLEMENT: 0.01,
    AMOUNT_MISMATCH: 0.01,
    DUPLICATE_SETTLEMENT: 0.005,
}
FAILED_SETTLED_RATE = 0.02
ORPHAN_RATE = 0.003
DEFAULT_SEED = 42
FEED_COLUMNS = ["settlement_id", "transaction_id", "amount", "currency", "fee", "settled_at", "batch_date"]


def ledger_extract(transactions: DataFrame) -> DataFrame:
    """Settleable ledger rows by business date: captured (succeeded or
    refunded) and failed live transactions."""
    kind = (F.when(F.col("status").isin("succeeded", "refunded"), F.lit("captured"))
            .when(F.col("status") == "failed", F.lit("failed")))
    return live_transactions(transactions).where(kind.isNotNull()).select(
        F.col("transaction_date").alias("batch_date"), "transaction_id", "amount", "currency", "status",
        kind.alias("kind"),
    )


def uniform(seed: int, tag: str, *parts: Column | str) -> Column:
    """A repeatable draw in [0, 1) from a hash of the seed, a tag and
    ``parts``."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.xxhash64(F.lit(seed), F.lit(tag), *cols)
    return F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)


def _rows(df: DataFrame, copies: Column) -> DataFrame:
    return df.select("*", F.explode(F.sequence(F.lit(1), copies)).alias("_copy"))


def inject_breaks(extract: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Return ``(feed, answer_key)``.

    ``feed`` has the settlement file columns plus ``expected_break`` (the
    injected type of the row's transaction, null when clean);
    ``answer_key`` is ``(batch_date, transaction_id, expected_break)`` for
    every injected break, missing settlements included.
    """
    drawn = uniform(seed, "break", "transaction_id")
    breaks = F.coalesce(*[F.when(drawn < limit, kind) for kind, limit in zip(RATES, accumulate(RATES.values()))])
    captured = extract.where(F.col("kind") == "captured").withColumn("expected_break", breaks)
    # Mismatch: move by 0.01 to 5.00 either way; when a downward move would
    # fall below 0.01 it goes upward instead, so it never equals the original.
    delta = (F.floor(uniform(seed, "delta", "transaction_id") * 500) + 1).cast("decimal(12,2)") / 100
    down = uniform(seed, "sign", "transaction_id") < 0.5
    lowered = F.col("amount") - delta
    moved = F.when(down & (lowered >= F.lit(0.01)), lowered).otherwise(F.col("amount") + delta)
    settled_captured = _rows(
        captured.where(F.coalesce(F.col("expected_break") != MISSING_SETTLEMENT, F.lit(True))),
        F.when(F.col("expected_break") == DUPLICATE_SETTLEMENT, 2).otherwise(1),
    ).withColumn(
        "amount",
        F.when(F.col("expected_break") == AMOUNT_MISMATCH, moved).otherwise(F.col("amount")).cast("decimal(12,2)"),
    )
    failed = _rows(
        extract.where((F.col("kind") == "failed") & (uniform(seed, "failed", "transaction_id") < FAILED_SETTLED_RATE))
        .withColumn("expected_break", F.lit(STATUS_MISMATCH)),
        F.lit(1),
    )
    # Orphans: per batch date, round-half-even(captured x 0.003) rows.
    per_date = extract.where(F.col("kind") == "captured").groupBy("batch_date").agg(
        F.bround(F.count(F.lit(1)) * F.lit(ORPHAN_RATE), 0).cast("int").alias("_n"))
    orphans = per_date.where(F.col("_n") > 0).select(
        "batch_date", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
    orphan_id = F.concat(F.lit("orphan-"), F.date_format("batch_date", "yyyyMMdd"), F.lit("-"),
                         F.col("_copy").cast("string"))
    orphans = orphans.select(
        "batch_date", orphan_id.alias("transaction_id"),
        (F.lit(5) + F.floor(uniform(seed, "orphan", orphan_id) * 49_501) / 100).cast("decimal(12,2)").alias("amount"),
        F.lit("USD").alias("currency"), F.lit(ORPHAN_SETTLEMENT).alias("expected_break"), "_copy",
    )
    cols = ["batch_date", "transaction_id", "amount", "currency", "expected_break", "_copy"]
    rows = settled_captured.select(*cols).unionByName(failed.select(*cols)).unionByName(orphans.select(*cols))
    settled_at = F.timestamp_seconds((F.unix_date(F.date_add("batch_date", 1)).cast("bigint") * 86_400) + 7_200)
    feed = rows.select(
        F.concat_ws("-", F.lit("s"), F.lit(str(seed)), F.col("transaction_id"),
                    F.col("_copy").cast("string")).alias("settlement_id"),
        "transaction_id", "amount", "currency",
        processor_fee("amount").alias("fee"),
        settled_at.alias("settled_at"),
        "batch_date", "expected_break",
    )
    key = captured.where(F.col("expected_break").isNotNull()).select(
        "batch_date", "transaction_id", "expected_break"
    ).unionByName(failed.select("batch_date", "transaction_id", "expected_break")).unionByName(
        orphans.select("batch_date", "transaction_id", "expected_break"))
    return feed, key


def write_answer_key(answer_key: DataFrame, dates: DataFrame, root: str) -> None:
    """Write ``dt=<date>/expected_breaks.json`` below ``root`` for each of
    ``dates`` (``batch_date``): one indented JSON array with an object per break
    of that day, an empty one if there is none.

    A day's document is written line by line in one task, never held whole."""
    item = F.struct("transaction_id", "expected_break")
    last = F.lead("expected_break").over(Window.partitionBy("batch_date").orderBy("transaction_id", "expected_break")).isNull()
    text = F.regexp_replace(F.to_json(item, {"pretty": "true"}), "(?m)^", "  ")
    objects = answer_key.select("batch_date", F.lit(1).alias("part"), "transaction_id",
                                F.concat(text, F.when(last, "").otherwise(",")).alias("line"))
    brackets = dates.select("batch_date").distinct().select(
        "batch_date", F.inline(F.array(*[F.struct(F.lit(part).alias("part"), F.lit(None).cast("string").alias("transaction_id"),
                                                  F.lit(line).alias("line")) for part, line in ((0, "["), (2, "]"))])))
    lines = objects.unionByName(brackets).withColumn("dt", F.col("batch_date").cast("string"))
    staging = f"{root}/_staging"
    (lines.repartition("dt").sortWithinPartitions("dt", "part", "transaction_id").select("line", "dt")
     .write.partitionBy("dt").text(staging))
    files = Files(answer_key.sparkSession, root)
    for written in files.glob(f"{staging}/dt=*/part-*"):  # one per day
        files.move(written, f"{root}/{written.split('/')[-2]}/expected_breaks.json")


def read_answer_key(spark: SparkSession, root: str) -> DataFrame:
    """The breaks in the documents below ``root``, each with its ``batch_date``."""
    schema = "transaction_id STRING, expected_break STRING, dt DATE"
    return spark.read.schema(schema).option("multiLine", True).json(root).withColumnRenamed("dt", "batch_date")


def answer_key_beside_feed(answer_key: DataFrame, feed: DataFrame, extract: DataFrame) -> DataFrame:
    """Each expected break with the feed's rows and amount for its transaction
    and the ledger's amount."""
    fed = feed.groupBy(F.col("transaction_id").alias("fed_id")).agg(
        F.count(F.lit(1)).alias("feed_rows"), F.sum("amount").alias("feed_amount"))
    ledger = extract.select(F.col("transaction_id").alias("ledger_id"), F.col("amount").alias("ledger_amount"))
    both = answer_key.join(fed, F.col("transaction_id").eqNullSafe(F.col("fed_id")), "left")
    both = both.join(ledger, F.col("transaction_id").eqNullSafe(F.col("ledger_id")), "left")
    return both.select("batch_date", "transaction_id", "expected_break",
                       F.coalesce("feed_rows", F.lit(0)).cast("bigint").alias("feed_rows"), "feed_amount", "ledger_amount")


def write_feed(feed: DataFrame, answer_key: DataFrame, root: str, dates: DataFrame | None = None) -> tuple[str, str]:
    """Write one CSV file with a header per ``dt=<batch date>`` folder, in
    the seven-column settlement file layout, and the answer key as one document
    per batch date of ``dates`` (default: those with a break)."""
    feed_path, key_path = f"{root}/settlements", f"{root}/ground_truth"
    (feed.select(*FEED_COLUMNS, F.col("batch_date").cast("string").alias("dt"))
     .repartition("dt").write.partitionBy("dt").option("header", True).csv(feed_path))
    write_answer_key(answer_key, answer_key if dates is None else dates, key_path)
    return feed_path, key_path


def as_settlements(feed: DataFrame) -> DataFrame:
    """A feed in the staged settlement shape the reconciliation reads."""
    return feed.select(*FEED_COLUMNS)


def score_detection(recon: DataFrame, answer_key: DataFrame) -> DataFrame:
    """Expected versus detected breaks per business date and type."""
    expected = answer_key.select(
        "transaction_id", F.col("expected_break").alias("break_type"),
        F.col("batch_date").alias("_e_date"), F.lit(True).alias("_e"))
    detected = recon.where(F.col("is_break")).select(
        "transaction_id", "break_type", F.col("business_date").alias("_d_date"), F.lit(True).alias("_d"))
    both = expected.join(detected, ["transaction_id", "break_type"], "full_outer")
    scored = both.groupBy(
        F.coalesce("_d_date", "_e_date").alias("business_date"), "break_type"
    ).agg(
        F.count_if(F.col("_e")).cast("bigint").alias("expected"),
        F.count_if(F.col("_d")).cast("bigint").alias("detected"),
        F.count_if(F.col("_e") & F.col("_d")).cast("bigint").alias("true_positives"),
    )
    def ratio(n: str, d: str) -> Column:
        return F.when(F.col(d) > 0, F.col(n) / F.col(d))

    return scored.select(
        "business_date", "break_type", "expected", "detected", "true_positives",
        ratio("true_positives", "detected").alias("precision"),
        ratio("true_positives", "expected").alias("recall"),
    )


# Job functions --------------------------------------------------------------

def ledger_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settleable ledger rows per business date."""
    return ledger_extract(current_transactions_from(spark, data_dir))


def inject_settlement_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A labelled settlement feed with injected breaks (seed 42), written
    as daily CSV files with their answer keys."""
    feed, key = inject_breaks(ledger_extract(current_transactions_from(spark, data_dir)))
    write_feed(feed, key, new_work_dir(spark, "inject_settlement_breaks"))
    return feed


def answer_key_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The injected breaks as read back from their daily answer keys."""
    extract = ledger_extract(store_table(spark, current_transactions_from(spark, data_dir), "current_transactions"))
    feed, key = inject_breaks(extract)
    _, key_path = write_feed(feed, key, new_work_dir(spark, "answer_key_files"), extract)
    return answer_key_beside_feed(read_answer_key(spark, key_path), feed, extract)


def score_break_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the reconciliation on an injected feed."""
    txns = store_table(spark, current_transactions_from(spark, data_dir), "current_transactions")
    feed, key = inject_breaks(ledger_extract(txns))
    settlements = store_table(spark, as_settlements(feed), "injected_feed")
    as_of = F.date_add(settlements.select(F.max("batch_date")).scalar(), 1)
    return score_detection(reconcile(txns, settlements, as_of, 1), key)


# Reference SQL (DuckDB) ----------------------------------------------------

LEDGER_EXTRACT_SQL = sql_with(CURRENT_TRANSACTIONS_CTES, """
SELECT transaction_date AS batch_date, transaction_id, amount, currency, status,
       CASE WHEN status IN ('succeeded', 'refunded') THEN 'captured' ELSE 'failed' END AS kind
FROM current_transactions
WHERE NOT is_deleted AND status IN ('succeeded', 'refunded', 'failed')""")
