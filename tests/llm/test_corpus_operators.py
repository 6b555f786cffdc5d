"""Filtering, redaction, mixing, sharding, archives and search on small rows."""

from __future__ import annotations

import hashlib
import io
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import queries
from ledgerflow.llm.language_id import fit_language_filters, language_of
from ledgerflow.llm.neighbours import nearest_vectors
from ledgerflow.llm.personal_data import find_personal_data, redact
from ledgerflow.llm.quality_rules import RULES, Text, order_rules, passes
from ledgerflow.llm.sharding import balanced_shards
from ledgerflow.llm.source_mix import mix_sources, source_targets
from ledgerflow.llm.warc import page_record, read_archives, read_records, write_archives

DOCS = "doc_id long, text string, source string, size string"


def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


# Quality

def test_measures_of_a_text():
    view = Text("a b c\n a b c d\n\na b c\n# x")
    assert (len(view.words), view.word_chars, view.symbols, view.repeated_lines) == (12, 12, 1, 1)
    assert view.repeated_words == 9
    assert Text(None).repeated_words == Text("").word_chars == 0


def test_any_order_of_rules_keeps_the_same_documents(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/documents.parquet")
    order = order_rules(table, share=1.0)
    assert sorted(rule.name for rule in order) == sorted(rule.name for rule in RULES)
    kept = {row.doc_id for row in table.where(passes(F.col("text"), order)).collect()}
    texts = {row.doc_id: row.text for row in table.collect()}
    assert kept == {i for i, text in texts.items() if not any(rule.breaks(Text(text)) for rule in RULES)}
    assert order_rules(table.limit(0)) == list(RULES)


# Personal data; all of it is made up for the tests

PRIVATE = [
    ("mail a.b@mail.example.com_x@y.zz now", "email:5:25 email:25:32"),
    ("é 1.2.3.4.5 and 300.1.1.1 or 10.0.0.255", "ip:2:9 ip:29:39"),
    ("4111 1111 1111 1111 and 4111111111111112", "card:0:19"),
    ("call +1 (555) 010-9999. or +12", "phone:5:22"),
    ("IBAN GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32", "iban:5:32"),
    ("AT61 1904 3002 3457 3201 BIC: X, AT611904300234573201 DE89 3704 0044 0532 0130 00 SWIFT", "iban:0:24 iban:33:53 iban:54:81"),
    ("her SSN 078-05-1120; part 078-05-1120", "ssn:8:19 ssn:26:37"),
    ("078-05-1120 (SSN)", "ssn:0:11"),
    ("SSN\n" + "078-05-1120\n" * 20, " ".join(f"ssn:{4 + 12 * i}:{15 + 12 * i}" for i in range(20))),
    ("078-05-1120\n" * 9 + "are SSNs" + "." * 300 + "078-05-1120", " ".join(f"ssn:{12 * i}:{12 * i + 11}" for i in range(9))),
    ("part number 078-05-1120", ""), ("", ""), (None, ""), ("1" * 30_000 + "." * 9 + "a" * 30_000, ""),
]


def test_personal_data_spans_and_redaction(spark):
    rows = [(i, text, "s", "clash") for i, (text, _) in enumerate(PRIVATE)]
    found = find_personal_data(docs(spark, rows)).withColumn("clean", redact(F.col("text"), F.col("personal_data")))
    for row in found.collect():
        text, expected = PRIVATE[row.doc_id]
        assert " ".join(f"{s.kind}:{s.start}:{s.end}" for s in row.personal_data) == expected, text
        for span in reversed(expected.split()):
            kind, start, end = span.split(":")
            text = text[:int(start)] + f"[{kind.upper()}]" + text[int(end):]
        assert row.clean == text


def test_base_spans_equal_a_plain_search(spark, sf_small):
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    counts = {row.doc_id: row.n_email for row in queries.personal_data_spans(spark, sf_small).collect()}
    for row in spark.read.parquet(f"{sf_small}/documents.parquet").collect():
        assert counts[row.doc_id] == len(list(email.finditer(row.text)))


# Mixing and sharding

def plain_targets(sizes: list[int], max_epochs: int) -> list[float]:
    """Deal words by weight and deal again what is above a limit."""
    limits, weights, fixed = [max_epochs * s for s in sizes], [1 + i % 3 for i in range(len(sizes))], {}
    while True:
        rest = sum(sizes) - sum(fixed.values())
        open_weight = sum(w for i, w in enumerate(weights) if i not in fixed)
        shares = {i: rest * w / open_weight for i, w in enumerate(weights) if i not in fixed}
        above = {i: limits[i] for i, share in shares.items() if share > limits[i]}
        if not above:
            return [fixed.get(i, shares.get(i)) for i in range(len(sizes))]
        fixed |= above


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1000, 5, 20, 3, 0, 700], [7], [1, 1, 500, 1]])
def test_targets_share_out_the_excess(spark, sizes):
    table = spark.createDataFrame([(chr(97 + i), size) for i, size in enumerate(sizes)], "source string, source_size long")
    found = source_targets(table, 3, [1, 2, 3]).orderBy("source").collect()
    assert [row.target for row in found] == pytest.approx(plain_targets(sizes, 3))


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 40), ["big", "big", "big", "small", None][i % 5], "clash") for i in range(1000)]
    rows += [(None, None, "big", None), (5, "w w", "big", None), (5, "w w", "big", None)]
    mixed = mix_sources(docs(spark, rows)).collect()
    again = mix_sources(docs(spark, rows[::-1])).collect()
    assert Counter(map(tuple, mixed)) == Counter(map(tuple, again))
    assert len(mixed) == len(rows) and all(0 <= row.copies <= 3 for row in mixed)
    for source in ("big", "small", None):
        own = [row for row in mixed if row.source == source]
        assert abs(sum(row.size * row.copies for row in own) - own[0].target) <= 40
        assert len({row.copies for row in own if row.size}) <= 2
    assert mix_sources(docs(spark, [])).collect() == []


def test_shards_are_contiguous_and_near_equal(spark):
    rows = [(i % 300, None, None, None) for i in range(1000)]
    sized = docs(spark, rows).withColumns({"size": (F.col("doc_id") % 17 + 1).cast("long"), "total": F.lit("clash"),
                                           "before": F.lit(1), "position": F.lit(2), "shard": F.lit("replaced")})
    placed = balanced_shards(sized, "size", ["doc_id"], 7)
    assert placed.columns == [c for c in sized.columns if c != "shard"] + ["shard", "slot"]
    placed = placed.orderBy("shard", "slot").collect()
    assert [row.doc_id for row in placed] == sorted(i % 300 for i in range(1000))
    assert {(row.total, row.before, row.position) for row in placed} == {("clash", 1, 2)}
    sizes = Counter()
    for row in placed:
        sizes[row.shard] += row.size
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 2 * 4 * 17
    for shard in range(7):
        slots = [row.slot for row in placed if row.shard == shard]
        assert slots == list(range(len(slots)))
    assert balanced_shards(sized.limit(0), "size", ["doc_id"], 7).collect() == []


@pytest.mark.parametrize("copies", [30, 400])
def test_equal_texts_share_a_shard(spark, copies):
    # 100 texts of their own and one, at a cut or over several, many times.
    rows = [(i, f"t{i:03d}", None, None) for i in range(100)] + [(1000 + i, "t050", None, None) for i in range(copies)]
    sized = docs(spark, rows).withColumn("size", F.lit(10))
    shards: dict[str, set[int]] = {}
    placed = balanced_shards(sized, "size", ["text", "doc_id"], 8).collect()
    for row in placed:
        shards.setdefault(row.text, set()).add(row.shard)
    assert len(placed) == len(rows) and all(len(found) == 1 for found in shards.values())
    assert sorted(row.slot for row in placed if row.shard in shards["t050"]) == list(range(sum(row.shard in shards["t050"] for row in placed)))


# Language

def test_languages_of_held_out_documents(spark, sf_mid):
    found = queries.document_languages(spark, sf_mid).where("held_out")
    table = spark.read.parquet(f"{sf_mid}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    right = found.join(table, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_texts_without_letters_or_labels(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "fr"), ("x", None)],
                                     "text string, lang string")
    texts = spark.createDataFrame([(0, None), (1, ""), (2, "12 !?"), (3, "the dog"), (4, "und der"), (5, "Ж")], "i int, text string")
    for filters, expected in ((fit_language_filters(labelled), ["und"] * 3 + ["en", "de", "de"]),
                              (fit_language_filters(labelled.limit(0)), ["und"] * 6)):
        found = texts.withColumn("l", language_of(F.col("text"), filters)).orderBy("i").collect()
        assert [row.l.lang for row in found] == expected
        assert all(0 <= row.l.score <= 1 for row in found)


def test_copies_do_not_sway_a_language_and_the_sample_is_bounded(spark):
    once = [(f"the cat saw word{chr(97 + i % 26)}{chr(97 + i // 26)}", "en") for i in range(600)]
    single, copied = (fit_language_filters(spark.createDataFrame(once + [("zig zag zug", "en")] * n, "text string, lang string"),
                                           triples_per_language=20) for n in (1, 900))
    assert (single.slots == copied.slots).all()
    few = fit_language_filters(spark.createDataFrame(once, "text string, lang string"), 50, 10_000)
    every = fit_language_filters(spark.createDataFrame(once, "text string, lang string"), 2000, 10_000)
    assert 0 < (few.slots > 0).sum() < (every.slots > 0).sum()


def test_clean_texts_of_any_script_stay(spark):
    # Made-up text: characters drawn at random from a large script, a short sentence and junk.
    draw = random.Random(1)
    rows = [(i, "".join(chr(draw.randrange(0x4E00, 0x5E00)) for _ in range(120)), "zh") for i in range(100)]
    rows += [(100 + i, "the cat and the dog saw the bird and the fish in the garden", "en") for i in range(3)]
    rows += [(200, "สวัสดีครับ ผมชื่อสมชาย ผมอาศัยอยู่ที่กรุงเทพมหานคร", None), (201, "12 !? " * 20, "en"), (202, "9#$7 " * 30 + "xq", "en"), (203, None, "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {row.doc_id: row.lang for row in queries.keep_known_languages(spark, table, "").collect()}
    assert found == {i: "zh" for i in range(100)} | {i: "en" for i in range(100, 103)} | {200: "und"}
    unlabelled = table.where("doc_id >= 99").withColumn("lang", F.lit(None).cast("string"))
    found = {row.doc_id: row.lang for row in queries.keep_known_languages(spark, unlabelled, "").collect()}
    assert found == dict.fromkeys([99, 100, 101, 102, 200, 202], "und")


# Near duplicates

def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    one, two, three, four = (" ".join(f"{word}{i}" for i in range(30)) for word in "abcd")
    rows = [(1, one, "x"), (1, one, "x"), (None, one, "y"), (7, one + " more", "z"), (None, two, "x"), (None, two, "x"),
            (5, three, "x"), (5, four, "x"), (9, four, "x"), (3, None, "x"), (None, "", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = queries.drop_near_duplicates(spark, table, "")
    assert kept.columns == table.columns
    assert Counter((row.doc_id, row.text) for row in kept.collect()) == Counter(
        [(1, one), (None, two), (5, three), (5, four), (3, None), (None, "")])


# Web archives

def test_pages_are_read_back_from_archives(spark):
    rows = [(1, "http://a/\r\nx y", "same"), (7, None, "same"), (7, None, "same"), (3, "http://b", "ü" * 70_000),
            (4, "http://c", None), (5, "http://d", ""), (None, "http://e", "same"), (None, "http://f", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = read_archives(write_archives(pages, archive_bytes=300)).collect()
    payloads = {row.payload_digest: bytes(row.payload) for row in found if row.record_type == "response"}
    got = sorted(((row.page_id, row.payload_bytes, payloads[row.payload_digest], row.record_type, row.refers_to) for row in found), key=str)
    data = "ü".encode() * 70_000
    assert got == sorted([
        (1, 4, b"same", "revisit", 7), (7, 4, b"same", "response", None), (7, 4, b"same", "revisit", 7),
        (3, len(data), data, "response", None), (4, 0, b"", "revisit", 5), (5, 0, b"", "response", None),
        (None, 4, b"same", "revisit", 7), (None, 5, b"alone", "response", None)], key=str)
    assert read_archives(write_archives(pages.limit(0))).count() == 0


def test_pages_of_one_payload_are_shared_among_tasks(spark):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.lit("not found").alias("html"))
    before = {key: spark.conf.get(key) for key in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for key, value in zip(before, ("false", "-1")):
            spark.conf.set(key, value)
        archives = write_archives(pages)
        sizes = [read_archives(archives.where(F.col("file") == row.file)).count() for row in archives.collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(sizes) == 3000 and max(sizes) < 1000


def test_damaged_archives_are_refused():
    record = page_record(1, "http://a", b"payload", None, False, "2000-01-01T00:00:00Z")
    assert len(list(read_records(io.BytesIO(record * 3)))) == 3
    with pytest.raises(EOFError):
        list(read_records(io.BytesIO(record + record[:-9])))


# Vector search

def test_nearest_vectors_against_all(spark, sf_mid):
    rows = spark.read.parquet(f"{sf_mid}/embeddings.parquet").collect()
    vectors = {row.vec_id: np.array(row.embedding, float) for row in rows}
    found: dict[int, list] = {}
    for row in queries.nearest_embeddings(spark, sf_mid).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    hits = 0
    for query_id, ids in found.items():
        q = vectors[query_id]
        score = {i: v @ q / np.linalg.norm(v) / np.linalg.norm(q) for i, v in vectors.items() if i != query_id}
        hits += len(set(ids) & set(sorted(score, key=lambda i: (-score[i], i))[:5]))
    assert len(found) == len([i for i in vectors if i % 50 == 0]) and hits >= 0.9 * 5 * len(found)


def test_odd_vectors_take_no_part_and_ties_go_to_small_ids(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]),
            (6, [1.0, 0.0, 0.0])] + [(i, [2.0, 0.0]) for i in range(200, 100, -1)] + [(7, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    found = nearest_vectors(vectors, vectors.where("vec_id < 6"), k=3).orderBy("rank").collect()
    assert [tuple(row) for row in found] == [(0, rank, 100 + rank, 1.0) for rank in (1, 2, 3)]


def test_digest_of_no_personal_data(spark, sf_small):
    row = queries.personal_data_spans(spark, sf_small).where("spans = ''").first()
    assert row.base_sha256 == hashlib.sha256(b"").hexdigest()
