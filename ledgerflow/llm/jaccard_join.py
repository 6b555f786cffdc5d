"""Groups of texts whose sets of word shingles overlap, by Jaccard similarity.

1. Texts with equal sets become one set.
2. Every set gets keys from its smallest elements under random orders.  Two
   similar sets share most elements, so one of the keys is the same in both;
   sets that are less alike rarely share one.  Sets with a common key form
   families.
3. Families are packed into blocks.  In a block, each set searches an inverted
   index of the others for the sets that occur often enough in its lists: short
   lists are merged with a heap, long ones are probed by binary search.
4. Links between sets are joined into components.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from math import ceil, log, log1p, log2

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.bitmaps import rows_likely_in
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.shingles import WordCodes, mix, shingle_set
from ledgerflow.llm.storage import stored

#: Similar sets have no common key with a probability of e to the minus this,
#: rarer than a collision of 64-bit hashes.
SURE = 28
#: About how likely two sets just similar enough share a given key.
KEY_SHARED = 0.42
#: Elements ordered at once.
SLICE = 4096
#: Weight of a probe against a heap step in the choice of the long lists.
PROBE_COST = 0.001
SETS_SCHEMA = "doc_id long, n_shingles long, set_id long, keys array<long>, near array<long>"


@lru_cache
def orders(percent: int) -> tuple[int, np.ndarray]:
    """How many smallest elements make a key, and the factors that order the
    elements, as many for each key.

    The smallest element of two sets under a random order is the same with the
    probability of their similarity.  Longer keys join fewer sets that aren't
    similar, but more of them are needed."""
    if percent == 100:
        return 1, np.empty((0, 1), np.uint32)
    length = min(8, round(log(KEY_SHARED) / log(percent / 100)))
    keys = ceil(SURE / -log1p(-(percent / 100) ** length))
    return length, np.random.default_rng(percent).integers(1 << 31, size=(keys * length, 1), dtype=np.uint32) * 2 + 1


def part_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, at least one of them in common with every similar but
    different set."""
    length, factors = orders(percent)
    if not len(hashes) or not len(factors):
        return hashes[:0]
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(len(factors), -1, np.int64).astype(np.uint32)
    for start in range(0, len(values), SLICE):
        np.minimum(smallest, (values[start:start + SLICE] * factors).min(axis=1), out=smallest)
    columns = smallest.reshape(-1, length).astype(np.uint64)
    keys = np.arange(len(columns), dtype=np.uint64)
    for i in range(length):
        keys = mix(mix(keys) + columns[:, i])
    return keys


def describe_sets(width: int, percent: int):
    """For batches of (``doc_id``, ``text``): each text's set and keys.

    Within a batch a key stays with the first set that has it; others name that
    set in ``near``.  So no key has more rows than there are batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, sizes, ids, keys = WordCodes(), [], [], []
            seen: set[int] = set()
            for text in batch.column("text"):
                hashes = shingle_set(text.as_py(), width, codes)
                set_id = xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63) if len(hashes) else None
                keys.append(part_keys(hashes, percent) if set_id not in seen else hashes[:0])
                seen.add(set_id)
                sizes.append(len(hashes))
                ids.append(set_id)
            owner = np.repeat(np.arange(len(ids)), [len(k) for k in keys])
            values = np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)
            _, first, key_no = np.unique(values, return_index=True, return_inverse=True)
            head = owner[first][key_no]
            names = np.array([0 if i is None else i for i in ids], np.int64)
            near = np.unique(np.stack([owner, head])[:, head != owner], axis=1)

            def lists(rows: np.ndarray, items: np.ndarray) -> pa.Array:
                ends = np.searchsorted(rows, np.arange(len(ids) + 1)).astype(np.int32)
                return pa.ListArray.from_arrays(pa.array(ends), pa.array(items))

            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                lists(owner[head == owner], values[head == owner]), lists(near[0], names[near[1]]),
            ], ["doc_id", "n_shingles", "set_id", "keys", "near"])

    return run


class Postings:
    """An inverted index: for each element, the numbers of the sets that hold it.

    An element's numbers lie in one sorted list for each group of sets that are
    already connected, so a search leaves out a whole group at once."""

    def __init__(self) -> None:
        self.lists: dict[int, dict[int, list[int]]] = {}

    def add(self, number: int, elements: list[int], group: int) -> None:
        for element in elements:
            self.lists.setdefault(element, {}).setdefault(group, []).append(number)

    def of(self, elements: list[int]) -> list[dict[int, list[int]]]:
        return [self.lists[element] for element in elements if element in self.lists]


def in_one_list(posting: dict[int, list[int]]) -> list[int]:
    lists = list(posting.values())
    return lists[0] if len(lists) == 1 else sorted(chain.from_iterable(lists))


def often_listed(postings: list[dict[int, list[int]]], least: int, need: Callable[[int], int],
                 filed: list[int]) -> int | None:
    """The first number that stands in ``need(number)`` of the postings, none of
    which needs fewer than ``least``; ``filed`` names the list that holds it.

    The shortest postings are merged with a heap.  So few are left out that a
    number missing from all the merged ones cannot reach its need.  Each number
    met is looked up in the others by binary search, from the shortest on, until
    it has reached its need or no longer can."""
    if len(postings) < least:
        return None
    lengths = [sum(map(len, posting.values())) for posting in postings]
    by_length = sorted(range(len(postings)), key=lengths.__getitem__)
    n_long = min(least - 1, int(least / (PROBE_COST * log2(lengths[by_length[-1]] + 1) + 1)))
    short, long = by_length[:len(postings) - n_long], by_length[len(postings) - n_long:]
    for number, run in groupby(heapq.merge(*[in_one_list(postings[i]) for i in short])):
        missing, left = need(number) - len(list(run)), n_long
        for i in long:
            if not 0 < missing <= left:
                break
            numbers = postings[i].get(filed[number], ())
            at = bisect_left(numbers, number)
            missing -= at < len(numbers) and numbers[at] == number
            left -= 1
        if missing <= 0:
            return number
    return None


def similar_sets(sets: list[np.ndarray], sides: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a block, as positions.

    Two sets are similar when they have ``percent`` / (100 + ``percent``) of the
    sum of their sizes in common.  Each set searches those before it and is
    linked with the first one found; then it searches again without the sets it
    is connected to, until nothing is found.  Sets with the most common elements
    come first: in a large group of near copies these resemble most others, so
    each copy ends its search early.  Sets of side 1 and 2 search only the other
    side, those of side 0 each other."""
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    places = [np.searchsorted(values, elements) for elements in sets]
    order = sorted(range(len(sets)), key=lambda i: -counts[places[i]].mean())
    sizes = [len(sets[i]) for i in order]
    ascending = sorted(sizes)
    group, members = list(range(len(order))), [[number] for number in range(len(order))]
    index, filed, links = [Postings() for _ in range(3)], [], []

    for this, position in enumerate(order):
        size, side = sizes[this], sides[position]
        elements = places[position][counts[places[position]] > 1].tolist()
        postings = index[-side % 3].of(elements)

        def need(number: int) -> int:
            return -(-percent * (size + sizes[number]) // (100 + percent))

        smallest = ascending[bisect_left(ascending, -(-percent * size // 100))]
        least = -(-percent * (size + smallest) // (100 + percent))
        while (other := often_listed(postings, least, need, filed)) is not None:
            links.append((position, order[other]))
            small, large = sorted((group[this], group[other]), key=lambda name: len(members[name]))
            for number in members[small]:
                group[number] = large
            members[large] += members[small]
            rest = ({name: numbers for name, numbers in posting.items() if group[name] != large} for posting in postings)
            postings = [posting for posting in rest if posting]
        filed.append(group[this])
        index[side].add(this, elements, group[this])
    return links


def search_block(width: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        codes, sets = WordCodes(), {}
        for set_id, side, text in zip(rows["set_id"], rows["side"], rows["text"]):
            hashes = shingle_set(text, width, codes)
            if len(hashes) and xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63) == set_id:
                sets[set_id] = hashes, side
        ids = list(sets)
        links = similar_sets([s for s, _ in sets.values()], [s for _, s in sets.values()], percent) if sets else []
        return pd.DataFrame([(ids[a], ids[b]) for a, b in links], columns=["a", "b"], dtype="int64")

    return run


def _blocks(families: DataFrame, block_shingles: int) -> DataFrame:
    """Deal the sets of families to blocks.  Small families share a block.  A
    family above the limit is dealt into chunks, and each pair of chunks is a
    block, so that its sets still all meet."""
    total = families.agg(F.sum("n_shingles")).first()[0] or 0
    sizes = families.groupBy("root").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("chunks"))
    chunk = F.pmod(F.xxhash64("set_id"), "chunks")
    packed = F.pmod(F.xxhash64("root"), F.lit(total // block_shingles + 1))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1), lambda other: F.struct(
        F.xxhash64("root", F.least("chunk", other), F.greatest("chunk", other)).alias("block"),
        F.when(F.col("chunk") == other, 0).when(F.col("chunk") < other, 1).otherwise(2).alias("side")))
    alone = F.array(F.struct(packed.alias("block"), F.lit(0).alias("side")))
    dealt = families.join(sizes, "root").withColumn("chunk", chunk)
    return dealt.select("doc_id", "set_id", F.when(F.col("chunks") > 1, pairs).otherwise(alone).alias("blocks"))


def similar_texts(docs: DataFrame, width: int = 5, percent: int = 80, block_shingles: int = 1_000_000) -> DataFrame:
    """Rows (``doc_id``, ``n_shingles``, ``component_id``), one per row of
    ``docs`` (``doc_id``, ``text``).

    Two texts are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` (80 to 100) hundredths;
    ``component_id`` is the smallest ``doc_id`` reachable by links.  A null or
    wordless text has no shingles and stands alone; so does a null ``doc_id``
    without links, whose component is null."""
    if not 80 <= percent <= 100:
        raise ValueError("percent must be between 80 and 100")
    docs = docs.select("doc_id", "text")
    sets = stored(docs.mapInArrow(describe_sets(width, percent), SETS_SCHEMA), "similar_texts")

    same_key = Window.partitionBy("key").orderBy("set_id")
    keyed = sets.select("set_id", F.explode("keys").alias("key")).withColumn("head", F.min("set_id").over(same_key))
    candidates = keyed.where("set_id != head").select(F.col("set_id").alias("a"), F.col("head").alias("b"))
    candidates = candidates.union(sets.select("set_id", F.explode("near")))
    families = connected_components(candidates).withColumnRenamed("node", "set_id")

    distinct_sets = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    members = stored(families.join(distinct_sets, "set_id"), "similar_texts")
    blocks = stored(_blocks(members, block_shingles), "similar_texts").withColumnRenamed("doc_id", "_id")
    # Only texts of families are shuffled; a broadcast join would grow with them.
    texts = rows_likely_in(docs, "doc_id", members.select("doc_id"))
    texts = texts.join(blocks.hint("merge"), texts["doc_id"].eqNullSafe(blocks["_id"])).select("set_id", "text", F.inline("blocks"))
    links = texts.groupBy("block").applyInPandas(search_block(width, percent), "a long, b long")

    groups = connected_components(links).withColumnRenamed("node", "set_id")
    named = distinct_sets.join(groups, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    first = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = named.join(first, "root").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
