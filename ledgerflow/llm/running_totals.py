"""Running totals over whole groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored


def running_totals(rows: DataFrame, value: str, order: list[str], group: str | None = None) -> DataFrame:
    """Add ``before`` (sum of ``value`` over earlier rows), ``position`` (rows
    before) and ``total`` (sum of ``value``), each over the rows of ``group``
    or over all rows.

    Rows are range-partitioned by group and order, so a group of any size
    spreads over many tasks; only one total per group and range is summed in
    sequence.  ``value`` and ``group`` must not be null.  Rows that tie on all
    of ``order`` take some order among themselves.
    """
    groups = [group] if group else []
    ranged = rows.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, "running_totals")

    def over(window, column: Column) -> Column:
        return F.coalesce(column.over(window), F.lit(0))

    ranges = ranged.groupBy(*groups, "_range").agg(F.sum(value).alias("_sum"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        *groups, "_range",
        over(earlier, F.sum("_sum")).alias("_sum_before"),
        over(earlier, F.sum("_rows")).alias("_rows_before"),
        over(whole, F.sum("_sum")).alias("total"),
    )
    inside = Window.partitionBy(*groups, "_range").orderBy(*order)
    inside_before = inside.rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumns({"_before": over(inside_before, F.sum(value)), "_row": F.row_number().over(inside) - 1})
        .join(ranges, [*groups, "_range"])
        .withColumns({
            "before": F.col("_before") + F.col("_sum_before"),
            "position": F.col("_row") + F.col("_rows_before"),
        })
        .drop("_range", "_before", "_row", "_sum_before", "_rows_before")
    )
