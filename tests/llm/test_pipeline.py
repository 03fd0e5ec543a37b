"""Test the corpus pipeline on documents with known defects, and the output of the built-in report queries."""

from __future__ import annotations

import hashlib
import html
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratehouse.llm import queries
from ratehouse.sources.scratch import create_local_df, materialize
from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.llm.corpus import documents, generate_text

PASSAGE = generate_text(900, 60)
QUESTION = generate_text(901, 30)
CLEAN_DOCS = {n: generate_text(n, 150) for n in range(10)} | {
    10: f"{generate_text(10, 100)} {PASSAGE} Released under the MIT License."
}
DIRTY_DOCS = {
    20: None,
    21: "spam " * 80,
    22: CLEAN_DOCS[0],
    23: CLEAN_DOCS[1].replace(" ", "  ").replace("b", "B"),
    24: f"{generate_text(24, 100)} {PASSAGE}",
    25: f"{generate_text(25, 100)} {QUESTION}",
}


def write_corpus(spark, output_dir, texts_by_id) -> str:
    docs = documents(spark, texts_by_id.items()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    tables = {
        "documents": docs.withColumns(
            {"source": F.lit("web"), "lang": F.lit(None).cast("string")}
        ),
        "labels": create_local_df(
            spark,
            [(doc_id, 1, None) for doc_id in CLEAN_DOCS],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": create_local_df(
            spark, [(10, QUESTION), (9, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), CLEAN_DOCS | DIRTY_DOCS
    )


def collect_by_doc_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_each_stage_removes_expected_defects_and_preserves_clean_documents(
    spark, folder
):
    docs = source_df = queries.read_table(spark, folder, "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), remaining_dirty_ids in zip(
        filters, [{22, 23, 24, 25}, {24, 25}, {24, 25}, {24}], strict=True
    ):
        docs = materialize(stage(spark, docs, folder), name)
        rows = collect_by_doc_id(docs)
        assert docs.dtypes == source_df.dtypes
        assert set(rows) - set(CLEAN_DOCS) == remaining_dirty_ids, name
        assert {doc_id: rows[doc_id].text for doc_id in CLEAN_DOCS} == CLEAN_DOCS
    assert (rows[24].text, rows[24].n_chars) == (
        generate_text(24, 100),
        len(generate_text(24, 100)),
    )
    assert set(collect_by_doc_id(pack(spark, docs, folder))) == {*CLEAN_DOCS, 24}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).isEmpty()


def test_reports_return_expected_summaries_and_checksums(spark, folder):
    overlaps = collect_by_doc_id(queries.benchmark_overlaps(spark, folder))
    assert overlaps[25][1:] == (130, 30, 2, hashlib.sha256(b"10,9").hexdigest(), True)
    assert overlaps[20][1:] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), False)

    findings = collect_by_doc_id(queries.license_findings(spark, folder))
    assert findings[10][1:] == (165, 1, 161, 161, "mit", "mit", 1)
    assert findings[20][1:] == (0, 0, None, None, "", "", 0)

    groups = collect_by_doc_id(queries.simhash_groups(spark, folder))
    assert groups[20].fingerprint == "0" * 16
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in groups.values())

    checksums = {
        doc_id: row.text_crc32
        for doc_id, row in collect_by_doc_id(
            queries.shard_places(spark, folder)
        ).items()
    }
    assert checksums == {
        doc_id: zlib.crc32((text or "").encode())
        for doc_id, text in (CLEAN_DOCS | DIRTY_DOCS).items()
    }

    pieces = collect_by_doc_id(queries.packed_pieces(spark, folder))
    assert pieces[20].ids_crc32 == zlib.crc32(b"\x01\0\0\0")
    [totals] = queries.token_totals(spark, folder).collect()
    assert totals.n_tokens + totals.n_docs == sum(
        piece.doc_tokens for piece in pieces.values()
    )


def test_benchmark_overlaps_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        queries.benchmark_overlaps(spark, data_dir),
        run_duckdb_sql(queries.BENCHMARK_OVERLAPS_SQL, data_dir),
    )


def test_extracts_article_text_from_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.01")

    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        row.page_id: extract_article(row.html)
        for row in queries.read_table(spark, data_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in queries.main_texts(spark, data_dir).collect()
    } == expected
