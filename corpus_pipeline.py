"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output and is materialized before the next one starts.
The other inputs, the labels and benchmark tables, are read from the data folder.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.llm import decontamination, packing, quality, simhash, substrings
from ratehouse.llm.frames import materialize
from ratehouse.llm.queries import build_piece_report, read_table, read_trusted_ids
from ratehouse.llm.tokens import Vocabulary
from ratehouse.session import open_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and resemble trusted text. Null and empty texts are dropped."""
    return quality.filter_by_quality(
        docs, quality.fit_likelihood_ratio(docs, read_trusted_ids(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Texts without words form one cluster."""
    return simhash.deduplicate_by_simhash(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings seen in earlier documents. Rows that lose every word are dropped; null texts are kept."""
    deduped = substrings.remove_repeats(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Documents without words are kept."""
    return decontamination.filter_uncontaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its pieces into sequences. A null text becomes a single end token."""
    return build_piece_report(packing.pack_documents(docs, Vocabulary.load()))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_text),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed sequences")
    args = parser.parse_args()
    packing.assemble_sequences(
        run(open_session("corpus-pipeline"), args.data)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
