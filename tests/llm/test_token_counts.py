"""Token counts against the tokenizer's own library."""

from __future__ import annotations

import pickle

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import token_counts
from ledgerflow.llm.queries import document_token_counts, tokenizer_file
from ledgerflow.llm.token_counts import TokenCounter, token_count

ODD = ["", " \n", "<|endoftext|>", "a<|startoftext|>B's  x<|endoftext|>", "İstanbul ΣΑΣ ΟΔΟΣ", "é ́x", "a\x1cb\x85c d e",
       "don't 'S 'll 1234 ½", "汉字漢字 ไทย", "x" * 5000, "ab" * 3000, "🎉👩‍👩‍👧 ﬁ Å", "\x00﻿", "hello​world", "1" * 300 + "!" * 700]


def library():
    return Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())


def test_odd_texts(spark):
    expected = [len(e.ids) for e in library().encode_batch(ODD, add_special_tokens=False)]
    counter = pickle.loads(pickle.dumps(TokenCounter(tokenizer_file("word_bpe_49k.json").decode())))
    assert [counter.count(text) for text in ODD] == expected
    rows = spark.createDataFrame([(i, text) for i, text in enumerate([*ODD, None])], "i int, text string")
    counts = rows.select("i", token_count(F.col("text"), counter).alias("n")).orderBy("i").collect()
    assert [row.n for row in counts] == [*expected, 0]
    assert rows.limit(0).select(token_count(F.col("text"), counter)).collect() == []


def test_whole_documents(spark, sf_small):
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    counts = {row.doc_id: row for row in document_token_counts(spark, sf_small).collect()}
    assert counts.keys() == texts.keys()
    for (i, text), encoded in zip(texts.items(), library().encode_batch(list(texts.values()), add_special_tokens=False)):
        n = len(encoded.ids)
        assert tuple(counts[i]) == (i, len(text.encode()), n, n > 2048)


def test_counts_stay_right_when_kept_ones_are_dropped(monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_BYTES", 20)
    counter, text = TokenCounter(tokenizer_file("word_bpe_49k.json").decode()), "some made up words someword " * 3
    assert counter.count(text) == len(library().encode(text, add_special_tokens=False).ids)
    assert sum(map(len, counter)) <= 20
