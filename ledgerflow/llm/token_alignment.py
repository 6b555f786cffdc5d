"""How two tokenizers cut the same texts, and which of their tokens go together.

Texts are worked in chunks, as Arrow tables with one row per token.  Running
sums of token lengths give each token's end; a join of both sides on document
and end shows where they meet.  Tokens whose bytes overlap are linked, and a
link counts for as many documents of the whole corpus as hold it."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerflow.llm.byte_bpe import SPLIT
from ledgerflow.llm.storage import stored

#: Characters of text that are worked at once; a longer text is worked alone.
CHUNK_CHARACTERS = 1_000_000
#: White space too long for the faster of two libraries that encode alike.
LONG_SPACE = re.compile(r"\s{10000}")
#: ``pairs`` holds linked token ids as ``a << 32 | b``, each once, and ``seen``
#: how often the document links them.  The row of a whole chunk has the number
#: of its documents that do.
ALIGNED = ("chunk long, whole_chunk boolean, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
           "pairs array<long>, seen array<long>")
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"

#: Encodes texts to token ids; the bytes of every id.
ByteTokenizer = tuple[Callable[[list[str]], list[list[int]]], pa.Array]


def byte_level_tokenizer(definition: str) -> ByteTokenizer:
    """From the text of a ``tokenizers`` file with a byte-level model whose ids
    follow the order of its merges.  Names of special tokens are plain text."""
    # Printable bytes are their own letters; the others have letters from 256 on, in order.
    letters = {ord(letter) for letter in ByteLevel.alphabet()}
    byte_of = dict(zip(sorted(letters), [b for b in range(256) if b in letters] + [b for b in range(256) if b not in letters]))
    ranks = {bytes(byte_of[ord(letter)] for letter in token): i for token, i in json.loads(definition)["model"]["vocab"].items()}
    fast = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    steady = Tokenizer.from_str(definition)
    steady.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return steady.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return (lambda texts: list(map(encode, texts))), pa.array(sorted(ranks, key=ranks.get))


def piece_tokenizer(model: bytes) -> ByteTokenizer:
    """From the bytes of a ``sentencepiece`` model."""
    library = SentencePieceProcessor(model_proto=model)
    ids = range(library.get_piece_size())
    tokens = [bytes([int(library.id_to_piece(i)[3:-1], 16)]) if library.is_byte(i)
              else library.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    return (lambda texts: library.encode(texts, num_threads=1)), pa.array(tokens)


def _tokens(ids: pa.ListArray, tokens: pa.Array, name: str) -> tuple[pa.Table, pa.Array]:
    """Document, end byte and id of each token, and the joined bytes of each
    document."""
    flat, document = pc.list_flatten(ids), pc.cast(pc.list_parent_indices(ids), pa.int64())
    parts = tokens.take(flat)
    ends = pc.cumulative_sum(pc.cast(pc.binary_length(parts), pa.int64()))
    before = pa.concat_arrays([pa.array([0], pa.int64()), ends]).take(ids.offsets[:-1])
    table = pa.table({"document": document, "end": pc.subtract(ends, before.take(document)), name: flat})
    return table, pc.binary_join(pa.ListArray.from_arrays(ids.offsets, parts), b"")


def _offsets(sizes_end: pa.Array) -> pa.Array:
    """List offsets from flags that mark the last value of each list."""
    ends = np.flatnonzero(sizes_end.to_numpy(zero_copy_only=False)) + 1
    return pa.array(np.concatenate([[0], ends]), pa.int32())


def align_chunk(doc_ids: pa.Array, texts: pa.Array, chunk: int, first: ByteTokenizer, second: ByteTokenizer) -> pa.Table:
    """The ``ALIGNED`` rows of some documents, and one for all of them."""
    texts = pc.fill_null(texts, "").to_pylist()
    spaced = [f" {text}" for text in texts]
    lists = pa.list_(pa.int64())
    a, a_bytes = _tokens(pa.array(first[0](spaced), lists), first[1], "a")
    b, b_bytes = _tokens(pa.array(second[0](texts), lists), second[1], "b")
    whole = pa.array([text.encode("utf-8", "surrogatepass") for text in spaced], pa.binary())
    alike = pc.and_(pc.and_(pc.equal(a_bytes, whole), pc.equal(b_bytes, whole)), pc.greater(pc.binary_length(whole), 1))
    a, b = (side.filter(alike.take(side["document"])) for side in (a, b))

    cuts = a.join(b, ["document", "end"], join_type="full outer", use_threads=False)
    cuts = cuts.sort_by([("document", "ascending"), ("end", "ascending")]).combine_chunks()
    in_a, in_b = pc.is_valid(cuts["a"]), pc.is_valid(cuts["b"])
    both = pc.and_(in_a, in_b)
    groups = pc.binary_join_element_wise(*(
        pc.binary_join(pa.ListArray.from_arrays(_offsets(both.filter(here)), pc.cast(cuts[name].filter(here), pa.string()).combine_chunks()), ",")
        for name, here in (("a", in_a), ("b", in_b))), "|")
    n = len(texts)

    def per_document(documents: pa.ChunkedArray) -> np.ndarray:
        return np.bincount(documents.to_numpy(), minlength=n)

    n_groups = per_document(cuts["document"].filter(both))
    offsets = pa.array(np.concatenate([[0], np.cumsum(n_groups)]), pa.int32())
    listed = pc.binary_join(pa.ListArray.from_arrays(offsets, groups), ";").to_pylist()

    # Every stretch between two cuts lies in one token of each side: one link.
    pair = pc.bit_wise_or(pc.shift_left(pc.fill_null_backward(cuts["a"]), 32), pc.fill_null_backward(cuts["b"]))
    links = pa.table({"document": cuts["document"], "pair": pair})
    links = links.group_by(["document", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("document")
    seen = links.group_by("pair", use_threads=False).aggregate([([], "count_all")])
    ends = np.concatenate([[0], np.cumsum(per_document(links["document"])), [len(links) + len(seen)]])
    ends[n + 1] = len(links) + len(seen)

    def lists_of(name: str) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(
            [*links[name].chunks, *seen[name].chunks]))

    zero = [0]
    return pa.table({
        "chunk": pa.array([chunk] * (n + 1), pa.int64()),
        "whole_chunk": [False] * n + [True],
        "doc_id": pa.concat_arrays([pc.cast(doc_ids, pa.int64()), pa.nulls(1, pa.int64())]),
        "n_a": np.append(per_document(a["document"]), zero), "n_b": np.append(per_document(b["document"]), zero),
        "n_groups": np.append(n_groups, zero),
        "groups_sha256": [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in listed] + [""],
        "pairs": lists_of("pair"), "seen": lists_of("count_all"),
    })


def count_links(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum up the links of a chunk's documents, given for each ``pair`` in the
    chunk how many ``documents`` of the corpus hold it and whether it is the
    ``best`` of its first token."""
    pairs, n = documents["pairs"].combine_chunks(), len(documents)
    links = pa.table({"row": pc.cast(pc.list_parent_indices(pairs), pa.int64()), "pair": pc.list_flatten(pairs),
                      "seen": pc.list_flatten(documents["seen"])})
    links = links.join(counts.select(["pair", "documents", "best"]), "pair", join_type="inner", use_threads=False)
    links = links.append_column("n_best", pc.multiply(links["seen"], pc.cast(links["best"], pa.int64())))
    links = links.append_column("weight", pc.multiply(links["seen"], links["documents"]))
    sums = links.group_by("row").aggregate([("seen", "sum"), ("n_best", "sum"), ("weight", "sum")])
    table = documents.drop_columns(["chunk", "pairs", "seen"]).append_column("row", pa.array(range(n), pa.int64()))
    table = table.join(sums, "row", join_type="left outer")
    for name, total in (("n_links", "seen_sum"), ("n_best", "n_best_sum"), ("count_sum", "weight_sum")):
        table = table.append_column(name, pc.fill_null(table[total], 0))
    return table.select([field.split()[0] for field in RESULT.split(", ")])


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Align the tokens of ``text`` by two tokenizers: A, defined by the text of
    a byte-level ``tokenizers`` file, and B, by the bytes of a ``sentencepiece``
    model.  A reads the text with the space in front that B adds by itself.

    Per row of ``docs``: ``doc_id``; tokens of each side; ``n_groups``, the
    stretches between places where tokens of both sides end; ``n_links``, the
    pairs of tokens whose bytes overlap; ``count_sum``, over the links, how many
    documents hold a link of the same two ids; ``n_best``, links for which that is
    the most of their A id, ties included; and a digest of the groups
    (``a1,a2|b1;a3|b2``, empty without tokens).

    Null and empty texts have no tokens, nor have those that one side doesn't
    give back byte by byte.  Rows with a repeated or null ``doc_id`` are documents
    of their own.  Other columns are ignored."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = byte_level_tokenizer(byte_level), piece_tokenizer(pieces)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(batch):
                done = size[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(size, done + CHUNK_CHARACTERS, "right")))
                part = batch.slice(start, end - start)
                yield from align_chunk(part["doc_id"], part["text"], chunk, *sides).to_batches()
                start, chunk = end, chunk + 1

    aligned = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED), "aligned_tokens")
    held = aligned.where("whole_chunk").select("chunk", F.explode(F.arrays_zip("pairs", "seen")).alias("p"))
    held = held.select("chunk", F.col("p.pairs").alias("pair"), F.col("p.seen").alias("seen"))
    counts = held.groupBy("pair").agg(F.sum("seen").alias("documents"))
    # A token has no more partners than the other vocabulary has tokens.
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = held.select(F.col("chunk").alias("in_chunk"), "pair").join(counts.withColumn("best", F.col("documents") == most), "pair")
    documents = aligned.where("NOT whole_chunk").drop("whole_chunk")
    return documents.groupBy("chunk").cogroup(counts.groupBy("in_chunk")).applyInArrow(count_links, RESULT)
