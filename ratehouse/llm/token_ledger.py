"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

A batch writes a positive entry for each inserted document, a negative entry for each deleted one, and
both for an update. The sum of these entries is added to the totals, so only the texts in the batch are
tokenized. Entries, totals and the batch id are committed atomically, and reapplying a committed batch
id is a no-op.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.llm.frames import Columns, map_texts, materialize
from ratehouse.llm.tokens import Encoder, Vocabulary
from ratehouse.schemas import Table
from ratehouse.sources.scratch import scratch_scope
from ratehouse.sources.store import TableStore, Version

_GROUP_KEYS = ["source", "lang", "tokenizer"]
_MEASURES = ["n_docs", "n_tokens", "n_bytes"]
_TOTALS = Table(
    "totals", dict.fromkeys(_GROUP_KEYS, "string") | dict.fromkeys(_MEASURES, "bigint")
)
_ENTRIES = Table("entries", {"doc_id": "bigint", **_TOTALS.columns})


class TokenLedger:
    """A directory-backed store of the signed entries from all batches and their running totals."""

    def __init__(self, spark: SparkSession, ledger_dir: str) -> None:
        self._store = TableStore(spark, ledger_dir)

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` for each non-empty group, including those with null keys."""
        return self._store.latest().read(_TOTALS)

    def documents(self) -> DataFrame:
        """Return each document's current contribution to the totals."""
        return _net_entries(self._store.latest().read(_ENTRIES), "doc_id")

    def apply(
        self,
        batch_id: str,
        vocabulary: Vocabulary,
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Commit a batch and return True, or return False if ``batch_id`` was already committed.

        ``upserts`` has ``doc_id``, ``text``, ``source`` and ``lang``. Its rows replace the existing counts
        for their ids under this tokenizer version; null text has no tokens. Rows that share an id are all
        counted and later replaced together; null is treated as a regular id. Ids in ``deletes`` are removed
        from the totals of every tokenizer version, and unknown ids are ignored. An id in both inputs is
        deleted and then inserted. If two writers run concurrently, one fails with ``ConcurrentWriteError``.
        """
        version = self._store.latest()
        if batch_id in version.notes.get("batches", []):
            return False
        draft = version.draft()
        with scratch_scope(self._store.spark):
            part = draft.append(
                _ENTRIES, _compute_deltas(version, vocabulary, upserts, deletes)
            )
        deltas = draft.read(_ENTRIES, [part]).drop("doc_id")
        draft.replace(_TOTALS, _net_entries(version.read(_TOTALS).unionByName(deltas)))
        draft.notes.setdefault("batches", []).append(batch_id)
        draft.commit()
        return True

    def compact(self) -> None:
        """Replace the entries with their per-document sums so later batches read fewer rows."""
        version = self._store.latest()
        draft = version.draft()
        draft.replace(_ENTRIES, _net_entries(version.read(_ENTRIES), "doc_id"))
        draft.commit()


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count tokens and bytes, returning one positive ledger entry per input row."""
    encoder = Encoder(vocabulary)

    def count_batch(rows: pa.RecordBatch, texts: list[bytes]) -> Columns:
        n_tokens = [len(encoder.encode(text)) for text in texts]
        return (
            rows["doc_id"],
            rows["source"],
            rows["lang"],
            n_tokens,
            [len(text) for text in texts],
        )

    typed_docs = docs.select(
        F.col("doc_id").cast("long"),
        *(F.col(c).cast("string") for c in ["source", "lang", "text"]),
    )
    schema = "doc_id long, source string, lang string, n_tokens long, n_bytes long"
    counts = map_texts(typed_docs, count_batch, schema)
    entries = counts.withColumns(
        {"tokenizer": F.lit(vocabulary.version), "n_docs": F.lit(1).cast("long")}
    )
    return entries.select(*_ENTRIES.columns)


def _compute_deltas(
    version: Version,
    vocabulary: Vocabulary,
    upserts: DataFrame | None,
    deletes: DataFrame | None,
) -> DataFrame:
    entries = version.read(_ENTRIES)
    additions = (
        entries.limit(0)
        if upserts is None
        else materialize(count_tokens(upserts, vocabulary), "counted")
    )
    changed_ids = additions.select(
        F.col("doc_id").alias("touched"), F.lit(False).alias("deleted")
    )
    if deletes is not None:
        changed_ids = changed_ids.union(
            deletes.select(F.col("doc_id").cast("long"), F.lit(True))
        )
    is_same_tokenizer = F.col("tokenizer") == vocabulary.version
    should_retract = F.col("doc_id").eqNullSafe(F.col("touched")) & (
        F.col("deleted") | is_same_tokenizer
    )
    retractions = entries.join(changed_ids, should_retract, "left_semi").withColumns(
        {name: -F.col(name) for name in _MEASURES}
    )
    return _net_entries(additions.unionByName(retractions), "doc_id")


def _net_entries(entries: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum signed entries by the group keys and ``extra_keys``, dropping rows where all measures net to zero."""
    sums = entries.groupBy(*extra_keys, *_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )
    return sums.filter(F.greatest(*(F.abs(name) for name in _MEASURES)) > 0)
