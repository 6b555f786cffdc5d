"""Byte-pair encoding against the tiktoken library, and packed rows read back."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerflow.llm import files
from ledgerflow.llm.byte_bpe import SPLIT, BytePairCodec, decode_ids, encode_text, read_ranks
from ledgerflow.llm.token_packing import pack, pack_documents
from ledgerflow.sources.tables import read_table

END = 50256
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def codec(ranks) -> BytePairCodec:
    return BytePairCodec(ranks)


def library(ranks, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_the_library(codec, ranks):
    rng, reference = random.Random(3), library(ranks, PATTERN)
    texts = ["", " ", "a  b", "a \nb", " it's 'S", "日本語 123 ½", "😀 😀x", "a" * 3000, "<|endoftext|>", "a\n\n\nb "]
    texts += ["".join(rng.choices(" \n\t'sdtA1é日.\x1c\x85\xa0x", k=rng.randrange(25))) for _ in range(2000)]
    for text in texts:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_every_token_has_its_rank(codec, ranks):
    assert all(codec.hash[token] == rank for token, rank in ranks.items())
    assert codec.hash[b"no such token"] is None


def test_columns_round_trip(spark, sf_small, codec):
    docs = read_table(spark, sf_small, "documents").select("text").union(spark.createDataFrame([(None,)], "text string"))
    back = docs.select("text", encode_text(F.col("text"), codec).alias("ids")).withColumn("back", decode_ids(F.col("ids"), codec))
    assert back.where(F.col("back") != F.coalesce("text", F.lit("")).cast("binary")).count() == 0


def test_pack_takes_the_tightest_row():
    sizes = [random.Random(i).randrange(1, 65) for i in range(500)]
    rows: list[int] = []
    expected = {}
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = [room for room in rows if room >= sizes[piece]]
        room = min(fitting, default=64)
        if fitting:
            rows.remove(room)
        expected[piece] = 64 - room
        rows.append(room - sizes[piece])
    places = pack(sizes, 64)
    assert [start for _, start in places] == [expected[i] for i in range(len(sizes))]
    assert 1 + max(row for row, _ in places) == len(rows)
    taken = {(row, at) for (row, start), size in zip(places, sizes) for at in range(start, start + size)}
    assert len(taken) == sum(sizes)


def test_documents_are_read_back_from_packed_rows(spark, ranks):
    texts = {1: "short", 2: "", 3: None, 4: "a longer text " * 40, 5: "one two three", 6: "x y " * 16}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    encoding = library(ranks, SPLIT)
    pieces = pack_documents(docs, encoding, END, length=32, group_tokens=100).orderBy("doc_id", "doc_start").collect()
    found: dict[int, list[int]] = {}
    for piece in pieces:
        ids, lengths, resets = (np.load(_file(piece, part)) for part in ("ids", "lengths", "resets"))
        assert piece.row * 32 + piece.row_start in lengths[:-1]
        assert lengths[-1] == ids.size
        assert np.flatnonzero(np.unpackbits(resets, axis=1)[:, :32]).tolist() == lengths[:-1].tolist()
        assert piece.doc_start == len(found.setdefault(piece.doc_id, []))
        found[piece.doc_id] += ids[piece.row, piece.row_start:piece.row_start + piece.n_tokens].tolist()
    assert found == {doc_id: encoding.encode_ordinary(text or "") + [END] for doc_id, text in texts.items()}


def _file(piece, part: str):
    import io

    with files.read(piece.folder, f"{piece.file}.{part}.npy") as stream:
        return io.BytesIO(stream.read())


def test_no_documents_no_rows(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, library(ranks, SPLIT), END).count() == 0
