"""Top-1 per key in log order, and one row per logged change.

Both use ``row_number() == 1`` over a window, which Spark plans as a
``WindowGroupLimit``: a partial top-1 runs before the shuffle, so a key
that holds a large share of the rows is reduced map-side instead of
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _descending(order: Sequence[str]):
    # A null loses to any value.
    return [F.col(c).desc_nulls_last() for c in order]


def latest_by_key(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    then_earliest: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the one that sorts first by ``order``, each column
    descending with nulls last.  Null keys form one group.  Rows still tied
    are broken by ``then_earliest`` ascending, so reruns pick the same row."""
    w = Window.partitionBy(*keys).orderBy(
        *_descending(order), *[F.col(c).asc_nulls_last() for c in then_earliest]
    )
    return (
        changes.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def dedupe_changes(
    changes: DataFrame,
    keys: Sequence[str],
    sequence: str,
    tiebreak: Sequence[str] = ("file_name", "file_row_number"),
) -> DataFrame:
    """One row per (key, sequence): the copy in the last file and row wins."""
    return latest_by_key(changes, [*keys, sequence], tiebreak)


def latest_per_run(changes: DataFrame, keys: Sequence[str], order: Sequence[str], then_earliest: Sequence[str],
                   first_run: Column, runs: int, run: str) -> DataFrame:
    """Per key and run, the row that :func:`latest_by_key` picks among those the
    run sees; ``run`` names the column with its number, from 0.

    ``first_run`` is the number of the first run that sees a row; all later ones
    see it too.  One row per key and first run is kept and then carried forward
    until a later one beats it, so changes aren't copied to every run."""
    first = f"{run}_first"
    seen = changes.withColumn(first, first_run).where(F.col(first) < runs)
    best = latest_by_key(seen, [first, *keys], order, then_earliest)
    # Structs compare field by field, nulls lowest.
    rank = F.struct(*order, *[(-F.unix_micros(c)).alias(f"early_{c}") for c in then_earliest])
    by_run = Window.partitionBy(*keys).orderBy(first)
    best = best.withColumn("_rank", rank).withColumn(
        "_beaten", F.max("_rank").over(by_run.rowsBetween(Window.unboundedPreceding, -1)))
    best = best.where(F.col("_beaten").isNull() | (F.col("_rank") > F.col("_beaten")))
    last = F.coalesce(F.lead(first).over(by_run), F.lit(runs)) - 1
    carried = best.withColumn("_last", last).withColumn(run, F.explode(F.sequence(first, "_last")))
    return carried.drop(first, "_rank", "_beaten", "_last")
