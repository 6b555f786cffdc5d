"""The stages of the corpus pipeline on a few documents, from raw to token ids."""

from __future__ import annotations

import random

import numpy as np

from ledgerflow.llm import queries
from ledgerflow.llm.byte_bpe import BytePairCodec
from ledgerflow.llm.storage import stored

STAGES = [queries.keep_known_languages, queries.drop_near_duplicates, queries.redact_personal_data,
          queries.repeat_by_source_weight, queries.encode_documents]
ENGLISH = "the cat sat on a mat while some dogs were running over green hills and under old trees near that river".split()
GERMAN = "der hund und die katze liefen über grüne hügel unter alten bäumen an jenem fluss während es regnete".split()


def test_documents_become_tokens(spark):
    rng = random.Random(5)
    prose = [(i, " ".join(rng.choices(words, k=60)), lang, "web" if i % 3 else "books")
             for i, (words, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 20)]
    mail = prose[2][1] + " write to jo@example.com"  # made up for the test
    rows = prose + [(100, prose[0][1], "en", "web"), (101, prose[1][1] + " fluss", None, "web"), (None, prose[3][1], "de", "books"),
                    (102, None, "en", "web"), (103, "", "en", "web"), (104, "#1 $2 %3 " * 30, "en", "web"), (105, mail + " now " + " ".join(ENGLISH), "en", None)]
    table = [(*row, len(row[1] or ""), "kept", 7.5) for row in rows]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long, target string, size double")
    columns = docs.columns
    for stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), "pipeline_test")
        assert docs.columns == columns
        assert {(row.target, row.size) for row in docs.collect()} == {("kept", 7.5)}
    clean = docs.collect()
    ids = {row.doc_id for row in clean}
    assert ids <= {*range(40), 105} and len(ids) >= 35  # copies, empty texts and junk are gone
    assert not any("jo@example.com" in row.text for row in clean)
    codec = BytePairCodec(queries.vocabulary())
    tokens = STAGES[-1](spark, docs, "").collect()
    assert sorted(codec.decode(row.ids).decode() for row in tokens) == sorted(row.text for row in clean)
    assert all(row.n_tokens == np.frombuffer(row.ids, "<u4").size for row in tokens)
