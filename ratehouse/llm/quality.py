"""Heuristic quality filters and a likelihood-ratio model that separates trusted text from the rest of a corpus.

Unigrams and bigrams are hashed into buckets. The bucket counts of the trusted documents and of the
full corpus define two multinomial distributions, and a document's score is the mean log ratio of the two
over its features (Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).

Only built-in Spark functions are used. Fitting takes one scan in which each task emits at most one row
per bucket; scoring takes a second scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratehouse.llm.frames import array_literal

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# In nats per feature. Text similar to the trusted documents scores around zero or slightly above.
THRESHOLD = -0.12

_WINDOW_WORDS = 5
_SYMBOLS = "#*$%&|<>"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
# Weights are integers in thousandths of a nat, so scores don't depend on summation order.
_LOG_RATIO_SCALE = 1000


@dataclass(frozen=True)
class LikelihoodRatio:
    """Per-bucket log-likelihood ratios of trusted text to the full corpus."""

    weights: tuple[int, ...]

    def score(self, features: Column) -> Column:
        """Return the mean weight of a document's hashed features in nats, or 0 if it has none."""
        weights = array_literal(self.weights)
        total = F.aggregate(
            features,
            F.lit(0).cast("long"),
            lambda acc, feature: acc + weights[_bucket(feature, len(self.weights))],
        )
        return total / _LOG_RATIO_SCALE / F.greatest(F.size(features), F.lit(1))


def fit_likelihood_ratio(
    docs: DataFrame,
    trusted_docs: DataFrame,
    bucket_bits: int = 15,
    smoothing: float = 8.0,
    max_trusted: int = 200_000,
) -> LikelihoodRatio:
    """Fit the model from feature counts of all documents and of those whose ``doc_id`` is in ``trusted_docs``.

    At most ``max_trusted`` ids are sampled by hash to bound the broadcast size. Corpus counts are
    scaled to the trusted total and ``smoothing`` is added to both, so very rare features get a
    negligible weight. If the trusted documents contain no words, all weights are 0.
    """
    n_buckets = 1 << bucket_bits
    trusted_ids = (
        trusted_docs.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    labeled_docs = docs.select("doc_id", "text").join(
        F.broadcast(trusted_ids.withColumn("trusted", F.lit(1))), "doc_id", "left"
    )
    features = _let(
        _word_hashes(_split_words(F.col("text"))),
        lambda hashes: F.concat(hashes, _bigram_hashes(hashes)),
    )
    counts = (
        labeled_docs.select("trusted", F.explode(features).alias("feature"))
        .groupBy(_bucket(F.col("feature"), n_buckets).alias("bucket"))
        .agg(F.count("trusted").alias("in_target"), F.count("*").alias("in_corpus"))
    )
    all_buckets = Window.partitionBy()
    expected = F.col("in_corpus") * (
        F.sum("in_target").over(all_buckets) / F.sum("in_corpus").over(all_buckets)
    )
    weight = F.log((F.col("in_target") + smoothing) / (expected + smoothing))
    weights = dict(
        counts.select(
            "bucket", F.round(_LOG_RATIO_SCALE * weight).cast("int")
        ).collect()
    )
    return LikelihoodRatio(tuple(weights.get(bucket, 0) for bucket in range(n_buckets)))


def assess_quality(
    docs: DataFrame, model: LikelihoodRatio, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, text metrics, ``base_failed``, ``kept`` and ``log_ratio`` for each input row.

    Words are split on ASCII whitespace; null text has no words. ``n_dup_lines`` counts non-blank lines
    that duplicate an earlier line, and ``n_repeat_words`` counts words covered by 5-grams that occur
    more than once. A document fails the base rules if it has fewer than 10 words or more than 20 percent
    repeated words. It is kept if it passes those rules and ``log_ratio`` is at least ``threshold``.
    """
    return docs.select(
        "doc_id", _build_quality_assessment(model, threshold).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, model: LikelihoodRatio, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as kept, unchanged. Duplicate rows are preserved."""
    return docs.filter(_build_quality_assessment(model, threshold)["kept"])


def _build_quality_assessment(model: LikelihoodRatio, threshold: float) -> Column:
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))

    def compute_metrics(words: Column, hashes: Column, bigrams: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.octet_length(text)
            - F.octet_length(_replace_each(text, _SYMBOLS, "")),
            "n_dup_lines": _let(lines, _count_duplicates),
            "n_repeat_words": _let(
                _window_hashes(hashes, bigrams), _count_repeated_words
            ),
        }
        columns = [count.cast("long").alias(name) for name, count in counts.items()]
        return F.struct(
            *columns, _let(F.concat(hashes, bigrams), model.score).alias("log_ratio")
        )

    def apply_rules(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < MIN_WORDS) | is_repetitive
        return (
            metrics.dropFields("log_ratio")
            .withField("base_failed", base_failed)
            .withField("kept", ~base_failed & (metrics["log_ratio"] >= threshold))
            .withField("log_ratio", metrics["log_ratio"])
        )

    def hash_and_compute_metrics(words: Column) -> Column:
        return _let(
            _word_hashes(words),
            lambda hashes: _let(
                _bigram_hashes(hashes),
                lambda bigrams: compute_metrics(words, hashes, bigrams),
            ),
        )

    return _let(_let(_split_words(text), hash_and_compute_metrics), apply_rules)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row. A plain column could be inlined into a lambda and evaluated per element."""
    return F.transform(F.array(value), body)[0]


def _replace_each(text: Column, characters: str, replacement: str) -> Column:
    """Replace each character in turn. A few literal replacements are several times faster than a regex class."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(replacement))
    return text


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(_replace_each(text, "\t\n\v\f\r", " "), " "), "")


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _combine_ngram_hashes(
    prefixes: Column, prefix_length: int, suffixes: Column
) -> Column:
    """Hash longer n-grams by combining each prefix hash with the suffix hash ``prefix_length`` words later."""
    n_grams = F.greatest(F.size(suffixes) - prefix_length, F.lit(0))
    return F.zip_with(
        F.slice(prefixes, 1, n_grams),
        F.slice(suffixes, prefix_length + 1, n_grams),
        lambda a, b: F.xxhash64(a, b),
    )


def _bigram_hashes(hashes: Column) -> Column:
    return _combine_ngram_hashes(hashes, 1, hashes)


def _window_hashes(hashes: Column, bigrams: Column) -> Column:
    """Hash every 5-gram by combining two bigram hashes and a word hash."""
    return _combine_ngram_hashes(_combine_ngram_hashes(bigrams, 2, bigrams), 4, hashes)


def _bucket(feature: Column, n_buckets: int) -> Column:
    return feature.bitwiseAND(n_buckets - 1)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(grams: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["gram"].isin(
                F.get(sorted_windows, i - 1)["gram"],
                F.get(sorted_windows, i + 1)["gram"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, n: acc + n)

    windows = F.transform(
        grams, lambda gram, i: F.struct(gram.alias("gram"), i.alias("start"))
    )
    starts = _let(F.sort_array(windows), find_duplicate_starts)
    # Skip the sort when there are no duplicate n-grams, which is true of most documents.
    return F.when(_count_duplicates(grams) == 0, 0).otherwise(
        _let(starts, count_covered_words)
    )
