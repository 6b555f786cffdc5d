"""Token counts by byte-pair merging, without emitting any token.

A word starts as its bytes.  The adjacent pair with the lowest rank is merged
again and again; the tokens left are the first symbols less the merges."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Bytes of words whose counts one Python worker keeps, and the longest word kept.
KEPT_BYTES, KEPT_WORD = 8 << 20, 256
#: Words of Latin letters, digits and signs, which every version of Unicode
#: splits alike and which normalizing only turns to lower case.
PLAIN = regex.compile(r"[!-~¡-¬®-ɏ]+")


class ByteLetters(dict):
    """The letters that stand for a character's bytes, for ``str.translate``."""

    def __init__(self, library: Tokenizer):
        super().__init__()
        self.library = library

    def __missing__(self, code: int) -> str:
        pieces = self.library.pre_tokenizer.pre_tokenize_str(chr(code))
        letters = self[code] = "".join(piece for piece, _ in pieces)
        return letters


class TokenCounter(dict):
    """Token counts of words (UTF-8) by a byte-level tokenizer that lower-cases
    and never joins words.

    ``definition`` is the text of its ``tokenizers`` file.  Its own rules
    normalize and split a word, and its special tokens count as one wherever
    they stand.  Counts are kept for the next time, up to ``KEPT_BYTES`` of
    words."""

    def __init__(self, definition: str):
        super().__init__()
        self.definition, self.kept = definition, 0
        rules, self.library = json.loads(definition), Tokenizer.from_str(definition)
        ids = rules["model"]["vocab"]
        self.size, self.ids, self.word_end = len(ids), ids, rules["model"]["end_of_word_suffix"]
        merges = rules["model"]["merges"]
        self.ranks = {ids[left] * self.size + ids[right]: rank for rank, (left, right) in enumerate(merges)}
        self.merged_ids = [ids[left + right] for left, right in merges]
        self.split = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = ByteLetters(self.library)
        special = map(regex.escape, sorted((token["content"] for token in rules["added_tokens"]), key=len, reverse=True))
        self.special = regex.compile("|".join(special) or "(?!)")

    def __reduce__(self):
        return TokenCounter, (self.definition,)

    def merged(self, piece: str) -> int:
        """Symbols of a piece left once no pair of neighbours has a rank.

        Each symbol links to the ones beside it.  A heap yields the lowest rank,
        the leftmost of equals; a pair that has changed since is passed over."""
        symbols = [*map(self.ids.__getitem__, piece[:-1]), self.ids[piece[-1] + self.word_end]]
        left = size = len(symbols)
        if size == 1:
            return 1
        rank_of, many = self.ranks.get, self.size
        now = [rank_of(a * many + b) for a, b in zip(symbols, symbols[1:])]  # rank of the pair that starts here
        heap = [rank * size + i for i, rank in enumerate(now) if rank is not None]
        heapq.heapify(heap)
        now.append(None)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        while heap:
            rank, start = divmod(heapq.heappop(heap), size)
            if now[start] != rank:
                continue
            middle = after[start]
            after[start] = end = after[middle]
            before[end] = start
            symbols[start] = joined = self.merged_ids[rank]
            now[start] = now[middle] = None
            left -= 1
            if end < size and (rank := rank_of(joined * many + symbols[end])) is not None:
                now[start] = rank
                heapq.heappush(heap, rank * size + start)
            if start:
                first = before[start]
                now[first] = rank = rank_of(symbols[first] * many + joined)
                if rank is not None:
                    heapq.heappush(heap, rank * size + first)
        return left

    def pieces(self, text: str) -> list[str]:
        """The pieces, as byte letters, that the tokenizer's rules make of a
        text without special tokens."""
        if PLAIN.fullmatch(text):
            return [piece.translate(self.letters) for piece in self.split.findall(text.lower())]
        rules = self.library
        return [piece for piece, _ in rules.pre_tokenizer.pre_tokenize_str(rules.normalizer.normalize_str(text))]

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8", "surrogatepass")
        count = len(self.special.findall(text))
        for part in self.special.split(text) if count else [text]:
            count += sum(map(self.merged, self.pieces(part)))
        if len(word) <= KEPT_WORD:
            self.kept += len(word)
            if self.kept > KEPT_BYTES:
                self.clear()
                self.kept = len(word)
            self[word] = count
        return count

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, text.encode("utf-8", "surrogatepass").split()))


def token_count(text: Column, counter: TokenCounter) -> Column:
    """How many tokens a text has, without added special tokens; 0 if null."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([counter.count(text or "") for text in batch], dtype="int64")

    return count.asNondeterministic()(text)  # so that Spark never repeats it for a second use
