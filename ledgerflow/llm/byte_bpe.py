"""Byte-level byte-pair encoding from a file of ranked tokens.

A piece of text that is a token as a whole is found with one look into a
minimal perfect hash of the vocabulary.  Other pieces start as linked bytes;
a heap yields the pair of neighbours with the lowest rank to join next."""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Contractions, words, numbers and signs with the space before them, white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Encoded pieces kept by each Python worker, by vocabulary, and the longest kept.
CACHE_PIECES, CACHED_LENGTH = 300_000, 64
_encoded: dict[int, dict[str, bytes | None]] = {}
_merged: dict[int, dict[str, bytes]] = {}


class TokenHash(dict):
    """Ranks of byte strings, None for those that are no tokens.

    A minimal perfect hash answers: tokens are dealt to buckets, and each
    bucket has a seed that sends its tokens to slots of their own.  Answers are
    kept for the next time, up to ``CACHE_PIECES`` of them."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        tokens, size = list(ranks), len(ranks)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, size)
        bucket = hashes % np.uint64(size // 4 + 1)
        members = np.split(np.argsort(bucket, kind="stable"), np.searchsorted(np.sort(bucket), np.arange(1, size // 4 + 1)))
        seeds, slots, taken = np.zeros(len(members), np.uint64), np.zeros(size, np.int64), np.zeros(size, bool)
        random = np.random.default_rng(0)
        for at in sorted(range(len(members)), key=lambda i: -len(members[i])):
            tries, found = 64, len(members[at]) == 0
            while not found:
                trial = random.integers(1 << 63, size=tries, dtype=np.uint64)
                places = np.sort((hashes[members[at]][:, None] ^ trial) % np.uint64(size), axis=0)
                fits = ~taken[places].any(axis=0) & (np.diff(places, axis=0) > 0).all(axis=0)
                found, tries = fits.any(), min(4 * tries, 1 << 16)
            if len(members[at]):
                seeds[at] = trial[fits.argmax()]
                own = (hashes[members[at]] ^ seeds[at]) % np.uint64(size)
                taken[own], slots[own] = True, members[at]
        self.seeds, self.size = seeds.tolist(), size
        self.slots = [(tokens[i], ranks[tokens[i]]) for i in slots.tolist()]

    def __missing__(self, piece: bytes) -> int | None:
        value = xxhash.xxh3_64_intdigest(piece)
        token, rank = self.slots[(value ^ self.seeds[value % len(self.seeds)]) % self.size]
        rank = rank if token == piece else None
        if len(piece) <= CACHED_LENGTH:
            if len(self) > CACHE_PIECES:
                self.clear()
            self[piece] = rank
        return rank

    def __reduce__(self):
        return _restore_hash, (self.seeds, self.size, self.slots)


def _restore_hash(seeds: list[int], size: int, slots: list[tuple[bytes, int]]) -> TokenHash:
    restored = TokenHash.__new__(TokenHash)
    restored.seeds, restored.size, restored.slots = seeds, size, slots
    return restored


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks from a file of lines with a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCodec:
    """Encodes texts to token ids and back; ids are ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.hash = TokenHash(ranks)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.name = hash(tuple(sorted(self.tokens.items())[-1000:]))
        self.split = regex.compile(SPLIT)

    def merge(self, piece: bytes) -> array:
        """Ids of a piece: the pair with the lowest rank is joined first, the
        leftmost of equals, until no pair of neighbours is a token."""
        whole = self.hash[piece]
        if whole is not None:
            return array("I", [whole])
        size, ranks = len(piece), self.hash
        after = list(range(1, size + 1))  # where the part that starts here ends; 0 once joined to the one before
        before = list(range(-1, size))
        heap = [(rank, i, i + 1, i + 2) for i in range(size - 1) if (rank := ranks[piece[i:i + 2]]) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if after[start] != middle or after[middle] != end:
                continue
            after[start], after[middle], before[end] = end, 0, start
            if start and (rank := ranks[piece[before[start]:end]]) is not None:
                heapq.heappush(heap, (rank, before[start], start, end))
            if end < size and (rank := ranks[piece[start:after[end]]]) is not None:
                heapq.heappush(heap, (rank, start, end, after[end]))
        ids, start = array("I"), 0
        while start < size:
            ids.append(ranks[piece[start:after[start]]])
            start = after[start]
        return ids

    def _encode(self, text: str) -> bytes:
        known, ids = _merged.setdefault(self.name, {}), []
        if len(known) > CACHE_PIECES:
            known.clear()
        for piece in self.split.findall(text):
            found = known.get(piece)
            if found is None:
                found = self.merge(piece.encode("utf-8", "surrogatepass")).tobytes()
                if len(piece) <= CACHED_LENGTH:
                    known[piece] = found
            ids.append(found)
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers.

        A single space between other characters always starts a piece, so the
        text is cut there and each stretch encoded once.  Where white space
        stands next to such a cut, the text is encoded as a whole."""
        known = _encoded.setdefault(self.name, {})
        first, *rest = text.split(" ")
        if first[-1:].isspace():
            return self._encode(text)
        try:
            return b"".join([self._encode(first), *map(known.__getitem__, rest)])
        except (KeyError, TypeError):
            pass
        if len(known) > CACHE_PIECES:
            known.clear()
        own = {}
        for part in set(rest).difference(known):
            loose = not part or part[0].isspace() or part[-1].isspace()
            kept = known if len(part) <= CACHED_LENGTH else own
            kept[part] = None if loose else self._encode(f" {part}")
        encoded = [own[part] if part in own else known[part] for part in rest]
        return self._encode(text) if None in encoded else b"".join([self._encode(first), *encoded])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_text(text: Column, codec: BytePairCodec) -> Column:
    """Token ids of a text as little-endian unsigned 32-bit integers; a null
    text is empty."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([codec.encode(text or "") for text in batch], dtype=object)

    return encode.asNondeterministic()(text)  # so that Spark never repeats it for a second use


def encode_and_decode(text: Column, codec: BytePairCodec) -> Column:
    """Struct of ``ids``, as from :func:`encode_text`, and ``decoded``, the bytes
    that they stand for, from one pass through Python."""

    @F.pandas_udf("ids binary, decoded binary")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [codec.encode(text or "") for text in batch]
            yield pd.DataFrame({"ids": ids, "decoded": list(map(codec.decode, ids))}, dtype=object)

    return convert.asNondeterministic()(text)  # so that Spark never repeats it for a second use


def decode_ids(ids: Column, codec: BytePairCodec) -> Column:
    """The bytes that token ids stand for; null ids are empty."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([codec.decode(ids or b"") for ids in batch], dtype=object)

    return decode(ids)
