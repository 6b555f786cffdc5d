"""Sets of numbers as bitmaps, small enough to send to every task.

A semi-join by bitmap leaves the rows where they are, so whole texts need no
shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_in(df: DataFrame, number: Column, numbers: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``number`` is among ``numbers`` (one column of longs).

    The bitmap takes 4 KB for every run of 32,768 numbers that holds one of
    them: about a bit for each row if the numbers lie close together."""
    wanted = F.col(numbers.columns[0])
    maps = numbers.groupBy(F.bitmap_bucket_number(wanted).alias("_run")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(wanted)).alias("_bits"))
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.withColumn("_run", F.bitmap_bucket_number(number)).join(F.broadcast(maps), "_run")
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*df.columns)


def rows_likely_in(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the column ``key`` of ``keys``, and about
    an eighth of the others.  A null is a key like any other."""
    slots = 8 * keys.count() + 1
    slot = F.pmod(F.xxhash64(key), F.lit(slots))
    return rows_in(df, slot, keys.select(slot.alias("slot")))
