"""License text detection using diagonal voting, as in sequence alignment (Pearson and Lipman, 1988).

Word n-grams from the corpus are joined to the template n-grams. Hits from one occurrence of a template
share a diagonal (text position minus template position); an inserted or deleted word shifts them to an
adjacent diagonal. Nearby diagonals with enough total votes form a candidate span, which is then aligned
with the template word by word. Each hit includes its context words, so the full text is never shuffled.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.llm.arrays import lengths_to_offsets, to_list_array, pack_binary_array
from ratehouse.llm.frames import (
    IDENTITY_SCHEMA,
    Columns,
    identity,
    map_batches,
    map_texts,
)
from ratehouse.llm.license_templates import TEMPLATES, Template
from ratehouse.llm.words import PUNCTUATION_TRANSLATION, WordBatch, rolling_hashes
from ratehouse.sources.scratch import create_local_df

GRAM_WORDS = 3
# Limits the size of the template broadcast, which takes about 50 bytes per word.
MAX_TEMPLATE_WORDS = 2_000_000

_CONTEXT_WORDS = 6
_WORD_BYTES = 8
_MATCHES_SCHEMA = "array<struct<first_word: long, n_words: long, template: long, label: string, similarity: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches``, in text order, for each input row.

    Words are split on ASCII punctuation and whitespace, compared ignoring ASCII case and indexed
    from 0; null text has no words. Each match contains its span, template index, template label and
    similarity: the number of aligned words divided by the template or span length, whichever is
    greater. Exact templates match at every occurrence, including overlapping ones. When other
    matches mostly overlap, only those with the highest similarity are kept.
    """
    template_words = WordBatch.of(
        [template.text.encode() for template in templates], PUNCTUATION_TRANSLATION
    )
    if (template_words.counts() < GRAM_WORDS).any() or len(
        template_words.hashes
    ) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates need {GRAM_WORDS} words each and may have {MAX_TEMPLATE_WORDS} in all"
        )
    texts = docs.select(identity().alias("identity"), "text")
    identity_ddl = f"identity {IDENTITY_SCHEMA}"

    def verify_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        doc_spans = (row.as_py() for row in batch["spans"])
        yield batch["identity"], [
            _verify_spans(spans, templates, template_words, min_similarity)
            for spans in doc_spans
        ]

    def count_words(rows: pa.RecordBatch, batch: list[bytes]) -> Columns:
        return rows["identity"], [
            len(text.translate(PUNCTUATION_TRANSLATION).split()) for text in batch
        ]

    hashed_docs = map_texts(
        texts, _hash_ngrams, f"{identity_ddl}, words binary, grams array<long>"
    )
    hits = _find_ngram_hits(hashed_docs, templates, template_words, min_similarity)
    matches = map_batches(
        _find_candidate_spans(hits),
        verify_batch,
        f"{identity_ddl}, matches {_MATCHES_SCHEMA}",
    )
    return (
        map_texts(texts, count_words, f"{identity_ddl}, n_words long")
        .join(matches, "identity", "left")
        .select(
            "identity.doc_id",
            "n_words",
            F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA)).alias("matches"),
        )
    )


def labels(matches: Column) -> Column:
    """Return the distinct match labels as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def _hash_ngrams(rows: pa.RecordBatch, texts: list[bytes]) -> Columns:
    words = WordBatch.of(texts, PUNCTUATION_TRANSLATION)
    ngrams = rolling_hashes(words.hashes, GRAM_WORDS)[words.window_starts(GRAM_WORDS)]
    offsets = lengths_to_offsets(np.maximum(words.counts() - GRAM_WORDS + 1, 0))
    return (
        rows["identity"],
        pack_binary_array(words.bounds, words.hashes),
        to_list_array(offsets, ngrams.view(np.int64)),
    )


def _find_ngram_hits(
    hashed_docs: DataFrame,
    templates: Sequence[Template],
    template_words: WordBatch,
    min_similarity: float,
) -> DataFrame:
    """Return each document n-gram that also occurs in a template, with its diagonal and context words."""
    ngrams = rolling_hashes(template_words.hashes, GRAM_WORDS).view(np.int64)
    rows = []
    for template_idx, (template, n_words) in enumerate(
        zip(templates, template_words.counts().tolist(), strict=True)
    ):
        ngram_count = n_words - GRAM_WORDS + 1
        max_edits = 0 if template.exact else int(n_words / min_similarity) - n_words
        # An edit can only invalidate the n-grams that overlap it.
        max_drift, min_votes = max_edits, max(ngram_count - GRAM_WORDS * max_edits, 1)
        template_ngrams = ngrams[template_words.bounds[template_idx] :][
            :ngram_count
        ].tolist()
        rows += [
            (ngram, template_idx, offset, max_drift, min_votes)
            for offset, ngram in enumerate(template_ngrams)
        ]
    ngram_lookup = create_local_df(
        hashed_docs.sparkSession,
        rows,
        "gram long, template int, offset int, drift int, min_votes int",
    )

    first_word = F.greatest(F.col("position") - _CONTEXT_WORDS, F.lit(0))
    context = F.substring(
        "words",
        first_word * _WORD_BYTES + 1,
        (GRAM_WORDS + 2 * _CONTEXT_WORDS) * _WORD_BYTES,
    )
    return (
        hashed_docs.select(
            "identity", "words", F.posexplode("grams").alias("position", "gram")
        )
        .join(F.broadcast(ngram_lookup), "gram")
        .select(
            "identity",
            "template",
            "drift",
            "min_votes",
            (F.col("position") - F.col("offset")).alias("diagonal"),
            F.struct(first_word.alias("first_word"), context.alias("words")).alias(
                "context"
            ),
        )
    )


def _find_candidate_spans(hits: DataFrame) -> DataFrame:
    """Return the runs of nearby diagonals that meet the vote threshold, grouped by document."""
    group_keys = ["identity", "template", "drift", "min_votes"]
    diagonals = hits.groupBy(*group_keys, "diagonal").agg(
        F.count("*").alias("votes"), F.collect_set("context").alias("contexts")
    )
    diagonal_window = Window.partitionBy("identity", "template").orderBy("diagonal")
    starts_new_run = F.col("diagonal") - F.lag("diagonal").over(
        diagonal_window
    ) > F.col("drift")
    return (
        diagonals.repartition("identity")
        .withColumn("apart", starts_new_run)
        .withColumn("run", F.count_if("apart").over(diagonal_window))
        .groupBy(*group_keys, "run")
        .agg(
            F.sum("votes").alias("votes"),
            F.collect_list(F.struct("diagonal", "votes", "contexts")).alias(
                "diagonals"
            ),
        )
        .filter(F.col("votes") >= F.col("min_votes"))
        .groupBy("identity")
        .agg(
            F.collect_list(
                F.struct("template", "drift", "min_votes", "diagonals")
            ).alias("spans")
        )
    )


def _verify_spans(
    spans: list[dict],
    templates: Sequence[Template],
    template_words: WordBatch,
    min_similarity: float,
) -> list[dict]:
    exact_matches, fuzzy_matches = [], []
    for span in spans:
        idx = span["template"]
        template = templates[idx]
        template_hashes = template_words.hashes[
            template_words.bounds[idx] : template_words.bounds[idx + 1]
        ]
        for match in _find_span_matches(
            span, template_hashes.tolist(), 1 if template.exact else min_similarity
        ):
            (exact_matches if template.exact else fuzzy_matches).append(
                match | {"template": idx, "label": template.label}
            )
    return sorted(
        exact_matches + _suppress_overlapping_matches(fuzzy_matches),
        key=lambda match: (match["first_word"], match["template"]),
    )


def _find_span_matches(
    span: dict, template_hashes: list[int], min_similarity: float
) -> list[dict]:
    """Find matches in a run of diagonals. Spurious hits can chain several, but each fits a band of width ``drift``."""
    diagonals = sorted(span["diagonals"], key=lambda hits: hits["diagonal"])
    offsets = [hits["diagonal"] for hits in diagonals]
    votes = np.array([hits["votes"] for hits in diagonals])
    bands = [
        slice(start, bisect_right(offsets, offset + span["drift"]))
        for start, offset in enumerate(offsets)
    ]
    matches = []
    for band in sorted(bands, key=lambda band: -votes[band].sum()):
        if votes[band].sum() >= span["min_votes"]:
            match = _align_template(diagonals[band], template_hashes)
            if match["similarity"] >= min_similarity and match not in matches:
                matches.append(match)
                votes[band] = 0
    return matches


def _align_template(diagonals: list[dict], template_hashes: list[int]) -> dict:
    """Align a template with the words in a diagonal band. Words outside every hit's context count as mismatches."""
    hash_by_position = {
        context["first_word"] + offset: word_hash
        for hits in diagonals
        for context in hits["contexts"]
        for offset, word_hash in enumerate(
            np.frombuffer(context["words"], np.uint64).tolist()
        )
    }
    min_diagonal = diagonals[0]["diagonal"]
    max_diagonal = diagonals[-1]["diagonal"]
    doc_hashes = [
        hash_by_position.get(position)
        for position in range(min_diagonal, max_diagonal + len(template_hashes))
    ]
    blocks = SequenceMatcher(
        None, doc_hashes, template_hashes, autojunk=False
    ).get_matching_blocks()[:-1]
    start, end = (blocks[0].a, blocks[-1].a + blocks[-1].size) if blocks else (0, 0)
    similarity = sum(block.size for block in blocks) / max(
        len(template_hashes), end - start
    )
    return {
        "first_word": min_diagonal + start,
        "n_words": end - start,
        "similarity": similarity,
    }


def _suppress_overlapping_matches(matches: list[dict]) -> list[dict]:
    """Drop matches mostly covered by higher-similarity matches, such as variants within a license family."""
    best_scores: dict[int, float] = {}
    retained_matches = []
    for match in sorted(matches, key=lambda match: -match["similarity"]):
        positions = range(match["first_word"], match["first_word"] + match["n_words"])
        if 2 * sum(
            best_scores.setdefault(pos, match["similarity"]) > match["similarity"]
            for pos in positions
        ) <= len(positions):
            retained_matches.append(match)
    return retained_matches
