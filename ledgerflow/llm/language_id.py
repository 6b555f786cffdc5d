"""Language identification with a Bloom filter for each language.

The filters are bit-sliced: a slot holds one bit per language, so one lookup
tells all languages that contain a letter triple.  A text's triples are counted
by language, less those that a filter of this fill reports by chance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BITS = 18
CHUNK = 1 << 20
LETTER = regex.compile(r"\p{L}")
WORDS = regex.compile(r"\p{L}+")
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
UNKNOWN = "und"


def triples(text: str) -> np.ndarray:
    """Hashes of all runs of three characters, white space around the text
    included."""
    codes = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    hashes = codes[:-2] * _FACTORS[0] + codes[1:-1] * _FACTORS[1] + codes[2:] * _FACTORS[2]
    return hashes ^ (hashes >> np.uint64(31))


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - SLOT_BITS)
    return (hashes * _FACTORS[1]) >> shift, (hashes * _FACTORS[2]) >> shift


@dataclass(frozen=True)
class LanguageFilters:
    """``slots``: one row per slot, one column per 64 languages."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        slots = np.zeros((1 << SLOT_BITS, -(-len(grams) // 64)), np.uint64)
        for i, hashes in enumerate(grams.values()):
            for at in _slots(hashes):
                slots[at, i // 64] |= np.uint64(1 << i % 64)
        return cls(list(grams), slots)

    def _bits(self, masks: np.ndarray) -> np.ndarray:
        return np.array([np.count_nonzero(masks[:, i // 64] & np.uint64(1 << i % 64))
                         for i in range(len(self.languages))], float)

    def chance(self) -> np.ndarray:
        """Share of unknown triples that each language's filter reports."""
        return (self._bits(self.slots) / len(self.slots)) ** 2

    def known(self, text: str, chance: np.ndarray) -> tuple[np.ndarray, int]:
        """Triples of the text that each language has, and all its triples."""
        hits, total = np.zeros(len(self.languages)), 0
        for start in range(0, len(text), CHUNK):
            first, second = _slots(triples(text[start:start + CHUNK]))
            hits += self._bits(self.slots[first] & self.slots[second])
            total += len(first)
        return np.clip((hits - total * chance) / (1 - chance), 0, None), total


def fit_language_filters(labelled: DataFrame, docs_per_language: int = 2000, triples_per_language: int = 500) -> LanguageFilters:
    """Learn filters from ``text`` and ``lang``, nulls left out.

    About ``docs_per_language`` different texts of each language are read,
    chosen by a hash; the triples found in most of them make the language's
    filter.  Copies count once, however many there are."""
    labelled = labelled.select("lang", "text").where("text IS NOT NULL AND lang IS NOT NULL")
    text_hash = F.xxhash64("text")
    # One row per language, as many as a filter slot has bits.
    share = labelled.groupBy("lang").agg((docs_per_language / F.approx_count_distinct(text_hash)).alias("share"))
    place = F.pmod(text_hash, F.lit(1 << 32)) / float(1 << 32)
    chosen = labelled.join(F.broadcast(share), "lang").where(place < F.col("share")).select("lang", "text").distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = [np.unique(triples(" ".join(WORDS.findall(text)))) for text in texts]
                grams, docs = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "docs": docs})

    counts = chosen.mapInPandas(count, "lang string, gram long, docs long").groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))
    ranked = counts.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("docs"), "gram")))
    top = ranked.where(F.col("place") <= triples_per_language).select("lang", "gram").toPandas()
    return LanguageFilters.build({lang: rows.to_numpy().view(np.uint64) for lang, rows in top.groupby("lang")["gram"]})


def language_of(text: Column, filters: LanguageFilters) -> Column:
    """Struct of ``lang`` (``und`` without letters), ``score`` (the language's
    share of the triples known to any, 0 to 1) and ``known`` (the share of the
    text's triples that the language has).  Ties go to the first language by
    name; a text none of whose triples is known has score 0."""

    @F.pandas_udf("lang string, score double, known double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        chance = filters.chance()
        for batch in batches:
            rows = []
            for value in batch:
                if value is None or not filters.languages or not LETTER.search(value):
                    rows.append((UNKNOWN, 0.0, 0.0))
                    continue
                hits, total = filters.known(value, chance)
                best = int(hits.argmax())
                rows.append((filters.languages[best], hits[best] / max(hits.sum(), 1e-9), min(1.0, hits[best] / total)))
            yield pd.DataFrame(rows, columns=["lang", "score", "known"])

    return predict.asNondeterministic()(text)  # so that Spark never repeats it for a second use
