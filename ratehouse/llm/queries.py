"""Queries that run each corpus operator on the full tables in a data directory and return a compact report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.llm import (
    backoff,
    decontamination,
    extraction,
    licenses,
    packing,
    quality,
    sharding,
    simhash,
    substrings,
)
from ratehouse.llm.license_templates import BASE_PHRASES, TEMPLATES
from ratehouse.llm.token_ledger import TokenLedger
from ratehouse.llm.tokens import Vocabulary
from ratehouse.sources.scratch import scratch_path

N_SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents that are labelled high quality and not flagged as toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def build_piece_report(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC32 checksum of their token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, likelihood ratio and quality filter result."""
    docs = read_table(spark, data_dir, "documents")
    return quality.assess_quality(
        docs, quality.fit_likelihood_ratio(docs, read_trusted_ids(spark, data_dir))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return build_piece_report(
        packing.pack_documents(
            read_table(spark, data_dir, "documents"), Vocabulary.load()
        )
    ).drop("ids")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing paragraphs and passages that occur earlier in the corpus."""
    return substrings.find_repeats(read_table(spark, data_dir, "documents"))


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 24 shards balanced by byte size."""
    return sharding.shard(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), N_SHARDS
    ).select(
        "row.doc_id",
        "size",
        F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from the full corpus."""
    return backoff.score_corpus(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, base phrase positions and highest match similarity."""
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    scan_results = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scan_results.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(base_template_ids)),
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        licenses.labels(F.col("base")).alias("base_labels"),
        licenses.labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents into a new ledger and return document, token and byte counts by source and language."""
    ledger = TokenLedger(spark, scratch_path(spark, "ledger"))
    ledger.apply(
        "documents", Vocabulary.load(), upserts=read_table(spark, data_dir, "documents")
    )
    return ledger.totals()


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, with a count and digest of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAPS_SQL = r"""
WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)),
sizes AS (SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT id, is_item, size, unnest(range(len(words) - size + 1)) AS first,
           unnest([array_to_string(words[n + 1 : n + size], ' ') FOR n IN range(len(words) - size + 1)]) AS wording
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 13)),
hits AS (
    SELECT d.id, coalesce(i.id::VARCHAR, '') AS item, unnest(range(d.first, d.first + d.size)) AS word
    FROM windows d JOIN windows i USING (wording) WHERE i.is_item AND NOT d.is_item),
per_document AS (
    SELECT id, count(DISTINCT word) AS words_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN per_document USING (id) WHERE NOT is_item
"""


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = extraction.extract(pages, extraction.fit_classifier(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
