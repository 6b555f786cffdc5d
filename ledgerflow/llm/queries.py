"""Each operator over its whole table, and the stages of the corpus pipeline."""

from __future__ import annotations

import os

import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.bitmaps import rows_in
from ledgerflow.llm.byte_bpe import SPLIT, BytePairCodec, encode_and_decode, encode_text, read_ranks
from ledgerflow.llm.jaccard_join import similar_texts
from ledgerflow.llm.language_id import UNKNOWN, fit_language_filters, language_of
from ledgerflow.llm.neighbours import nearest_vectors
from ledgerflow.llm.personal_data import BASE_KINDS, find_personal_data, redact
from ledgerflow.llm.quality_rules import order_rules, quality_report
from ledgerflow.llm.sharding import balanced_shards
from ledgerflow.llm.source_mix import mix_sources
from ledgerflow.llm.storage import limit_batches, stored
from ledgerflow.llm.token_alignment import align_tokenizers
from ledgerflow.llm.token_counts import TokenCounter, token_count
from ledgerflow.llm.token_packing import pack_documents
from ledgerflow.llm.warc import read_archives, write_archives
from ledgerflow.sources.tables import read_table

END_OF_TEXT = 50256
#: A text is in a language that knows this share of its letter triples.  In
#: scripts of thousands of characters clean texts reach less, so a text below it
#: is dropped only if less than this share of its visible characters are letters,
#: and never below so many characters.
LEAST_KNOWN, LEAST_LETTERS, SHORT_TEXT = 0.1, 1 / 3, 40
#: Documents with more tokens than this don't fit a model's context.
TOKEN_LIMIT = 2048
#: Below this share a language knows no more than a few foreign words of a text.
FOREIGN_WORDS = 0.01


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The 50k-token byte-level vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether it passes all quality rules."""
    docs = read_table(spark, data_dir, "documents")
    report = quality_report(F.col("text"), order_rules(docs))
    return docs.select("doc_id", report.alias("r")).select(
        "doc_id", F.col("r.words").alias("n_words"), "r.word_chars", F.col("r.symbols").alias("n_symbols"),
        F.col("r.repeated_lines").alias("n_dup_lines"), F.col("r.repeated_words").alias("n_repeat_words"),
        "r.base_failed", "r.kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return similar_texts(read_table(spark, data_dir, "documents"), width=3, percent=90)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document.

    ``spans`` lists kind:start:end; ``base_sha256`` is the digest of such a
    list with only e-mail and IP addresses, card and phone numbers."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = [kind.name for kind in BASE_KINDS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def only(kinds: list[str]) -> Column:
        return F.filter("personal_data", lambda s: s["kind"].isin(kinds))

    counts = [F.size(only([kind])).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id", *counts, F.sha2(listed(only(base)), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 24 shards of near-equal bytes.

    Documents are sorted by a hash of their text, so equal texts share a shard
    and every shard is a fair sample."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return balanced_shards(docs, "size", ["text_hash", "doc_id"], 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    filters = fit_language_filters(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", language_of(F.col("text"), filters).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.known")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the web archives it was written to."""
    records = read_archives(write_archives(read_table(spark, data_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of its decoded bytes."""
    limit_batches(spark)
    tokens = encode_and_decode(F.col("text"), BytePairCodec(vocabulary()))
    return read_table(spark, data_dir, "documents").select("doc_id", tokens.alias("t")).select(
        "doc_id", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"), F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents by source weights takes from each."""
    mixed = mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents: where each piece of a document is."""
    encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=vocabulary(), special_tokens={})
    return pack_documents(read_table(spark, data_dir, "documents"), encoding, END_OF_TEXT)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has too many tokens."""
    counter = TokenCounter(tokenizer_file("word_bpe_49k.json").decode())
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), counter).alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in each document."""
    limit_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    return align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those that no language knows and
    that are mostly digits and symbols.

    ``lang`` becomes the language found.  Where that is unsure, a given ``lang``
    stays, and a text in none of the languages learned gets ``und``."""
    limit_batches(spark)
    filters, text, known = fit_language_filters(docs), F.col("text"), F.col("_found.known")
    docs = docs.withColumn("_found", language_of(text, filters))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", ""))
    visible = F.length(F.regexp_replace(text, r"[\s\p{Z}]+", ""))
    plausible = (known >= LEAST_KNOWN) | (F.length(text) < SHORT_TEXT) | (letters >= visible * LEAST_LETTERS)
    kept = docs.where(text.rlike(r"\p{L}") & (plausible if filters.languages else F.lit(True)))
    unsure = F.coalesce("lang", F.when(known >= FOREIGN_WORDS, F.col("_found.lang")), F.lit(UNKNOWN))
    return kept.withColumn("lang", F.when(known >= LEAST_KNOWN, F.col("_found.lang")).otherwise(unsure)).drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of similar documents: that with the smallest
    id, null ids last.

    Rows are told apart by a number of their own, stored with them, as ids may
    repeat or be missing."""
    docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    groups = similar_texts(docs.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").join(docs.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.groupBy("component_id").agg(first.alias("_row")).select("_row")
    return rows_in(docs, F.col("_row"), kept).drop("_row")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    found = find_personal_data(docs).withColumn("text", redact(F.col("text"), F.col("personal_data")))
    return found.withColumn("n_chars", F.length("text").cast("long")).drop("personal_data")


def repeat_by_source_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    read = ["doc_id", "text", "source"]
    others = F.struct(F.lit(0), *[F.col(column) for column in docs.columns if column not in read])
    mixed = mix_sources(docs.select(*read, others.alias("others"))).where("copies > 0")
    mixed = mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return mixed.select(*[column if column in read else F.col("others")[column].alias(column) for column in docs.columns])


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, little-endian unsigned 32-bit integers."""
    limit_batches(spark)
    ids = docs.select("doc_id", "lang", "source", encode_text(F.col("text"), BytePairCodec(vocabulary())).alias("ids"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
