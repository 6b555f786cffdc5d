"""Mixing document sources to target weights.

Each source gets a share of the words in proportion to its weight, at most
``max_epochs`` times what it has.  Whole passes over a source come first; the
rest of its target is filled by weighted sampling without replacement: every
document draws an exponential key divided by its quality, and documents are
taken in order of their keys until the target is reached."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.running_totals import running_totals
from ledgerflow.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column, words: Column) -> Column:
    """Between 0 and 1: words against words and stray symbols."""
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return (words + 1) / (words + F.coalesce(symbols, F.lit(0)) + 1)


def draw(text: Column, doc_id: Column, quality: Column, seed: int) -> Column:
    """A document's place in its source's sampling order, the same in every run."""
    bits = F.xxhash64(F.lit(seed), doc_id, text)
    uniform = (bits.bitwiseAND(F.lit((1 << 53) - 1)) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.struct((-F.log(uniform) / quality).alias("key"), doc_id.alias("id"), bits.alias("bits"))


def source_targets(sizes: DataFrame, max_epochs: int, weights: list[int]) -> DataFrame:
    """Targets for (``source``, ``source_size``): weights are dealt in turn to
    the sources sorted by code point, null last.

    A source takes ``level * weight`` words or its limit.  Setting the sources
    with the lowest limit per weight aside one by one raises the level until
    no other source is above its limit, and lowers it from there on, so the
    level sought is the highest one."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    aside = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1)
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(aside), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(aside), F.lit(0))
    return (
        sizes.withColumn("source_no", F.row_number().over(by_name))
        .withColumns({"weight": weight, "limit": F.col("source_size") * max_epochs})
        .withColumn("_level", words_left / weight_left)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("_level") * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def mix_sources(docs: DataFrame, seed: int = 7, max_epochs: int = 3, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add to every document ``size`` (words), ``source_size``, ``target`` and
    ``copies``, the times the mix takes it (0 to ``max_epochs``).

    Needs ``doc_id``, ``text`` and ``source``.  A null text has no words; null
    sources form one source; repeated rows are taken together or not at all.
    Columns of ``docs`` with the added names are replaced.  The taken words of
    a source miss its target by at most half a document."""
    docs = docs.drop("size", "source_size", "target", "copies", "source_no")
    words = word_count(F.col("text"))
    sized = docs.withColumn("size", words)
    sized = sized.withColumn("_draw", draw(F.col("text"), F.col("doc_id"), text_quality(F.col("text"), F.col("size")), seed))
    slim = stored(sized.select("source", "size", "_draw"), "source_mix")

    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, max_epochs, list(weights)), "source_mix")
    targets = targets.withColumn("_epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    targets = targets.withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))

    same_source = slim["source"].eqNullSafe(targets["source"])
    queue = slim.join(targets, same_source).select("source_no", "size", "_draw", "_rest")
    queue = running_totals(queue, "size", ["_draw"], "source_no")
    last = (
        queue.where((F.col("before") + F.col("size") / 2 <= F.col("_rest")) & (F.col("_rest") > 0))
        .groupBy("source_no").agg(F.max("_draw").alias("_last"))
    )
    plan = stored(targets.join(last, "source_no", "left"), "source_mix").withColumnRenamed("source", "_source")
    extra = F.coalesce((F.col("_draw") <= F.col("_last")).cast("int"), F.lit(0))
    return (
        sized.join(plan, sized["source"].eqNullSafe(plan["_source"]))
        .withColumn("copies", (F.col("_epochs") + extra).cast("int"))
        .drop("_draw", "_source", "_epochs", "_rest", "_last", "source_no")
    )
