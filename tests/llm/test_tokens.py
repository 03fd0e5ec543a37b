"""Test encoding, sequence packing and the token ledger against the reference tokenizer."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratehouse.llm import packing
from ratehouse.llm.token_ledger import TokenLedger
from ratehouse.llm.tokens import Encoder, Vocabulary
from ratehouse.sources.scratch import create_local_df, materialize
from ratehouse.sources.store import Transaction
from tests.failing import SimulatedCrashError, patch_to_fail_once
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_matches_reference_tokenizer(vocabulary, ids_of):
    rng = random.Random(1)
    fragments = [
        *"aZ é1.'\n\t\x1c\x85 　日🙂",
        "  ",
        "'s",
        "'LL",
        " the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(2000)] + [
        text or "" for _, text in EDGE_CASE_ROWS
    ]
    texts += [
        "".join(f"{chr(codepoint)}'s " for codepoint in range(0, 0xD800, 7)),
        "a" + " " * 5000 + "b",
    ]
    encoder = Encoder(vocabulary)
    assert [encoder.encode(text.encode()).tolist() for text in texts] == [
        ids_of(text) for text in texts
    ]


def test_packing_preserves_all_tokens_and_fills_sequences(spark, vocabulary, ids_of):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, n * 3)) for n in range(500)]
    packed_df = materialize(
        packing.pack_documents(
            documents(spark, rows), vocabulary, lane_bytes=1_500_000
        ),
        "pieces",
    )
    chunks = packed_df.collect()
    sequences = defaultdict(list)
    token_counts = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        assert (chunk.offset, chunk.length) == (
            len(sequences[chunk.sequence_id]),
            len(ids),
        )
        sequences[chunk.sequence_id] += ids
        token_counts.update(
            (chunk.doc_id, chunk.doc_tokens, *entry)
            for entry in enumerate(ids, chunk.start)
        )

    tokenized_docs = [(doc_id, [*ids_of(text), 1]) for doc_id, text in rows]
    assert token_counts == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in tokenized_docs
        for entry in enumerate(ids)
    )
    assert max(map(len, sequences.values())) == 2048
    assert token_counts.total() / (2048 * len(sequences)) > 0.94
    assembled_rows = packing.assemble_sequences(packed_df).collect()
    assert {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assembled_rows
    } == sequences


def test_each_size_class_packs_fixed_number_of_unsplit_documents(spark, vocabulary):
    lengths = [40] * 3 + [30] * 4 + [20] * 7
    docs_df = documents(
        spark, [(doc_id, " a" * (length - 1)) for doc_id, length in enumerate(lengths)]
    )
    sequences = packing.assemble_sequences(
        packing.pack_documents(docs_df, vocabulary, capacity=64, max_slack=64)
    ).collect()
    assert sorted(row.lengths for row in sequences) == [
        [20],
        *[[20] * 3] * 2,
        *[[30] * 2] * 2,
        *[[40]] * 3,
    ]


def test_packing_empty_input_returns_no_rows(spark, vocabulary):
    assert packing.pack_documents(documents(spark, []), vocabulary).isEmpty()


def make_batch_df(spark, rows):
    ddl = "doc_id long, text string, source string, lang string, n_tokens string"
    return create_local_df(spark, [(*row, "own") for row in rows], ddl)


def test_totals_after_upserts_and_deletes_match_full_recount(
    spark, tmp_path, vocabulary, ids_of
):
    ledger = TokenLedger(spark, str(tmp_path))
    unchanged_rows = [
        (4, None, None, None),
        (5, "twice", "web", "en"),
        (5, "twice", "web", "en"),
    ]
    first_batch = [
        (1, "a b", "web", "en"),
        (2, "c", "web", "de"),
        (3, "d", "gone", "en"),
        (None, "e", "web", "en"),
    ]
    second_batch = [
        (1, generate_text(1, 5000), "web", "en"),
        (2, "c", "web", "fr"),
        (6, "", "web", "en"),
        (None, "f g", "web", "en"),
    ]
    assert ledger.apply(
        "first", vocabulary, make_batch_df(spark, first_batch + unchanged_rows)
    )
    deletes_df = create_local_df(spark, [(3,), (3,), (6,), (99,)], "doc_id long")
    with patch_to_fail_once(Transaction, "commit"), pytest.raises(SimulatedCrashError):
        ledger.apply(
            "second", vocabulary, make_batch_df(spark, second_batch), deletes_df
        )
    assert ledger.apply(
        "second", vocabulary, make_batch_df(spark, second_batch), deletes_df
    )
    assert not ledger.apply("first", vocabulary, make_batch_df(spark, first_batch))

    expected = defaultdict(lambda: np.zeros(3, int))
    for _, text, *group_key in second_batch + unchanged_rows:
        expected[*group_key, vocabulary.version] += (
            1,
            len(ids_of(text)),
            len((text or "").encode()),
        )
    assert sort_rows(ledger.totals().collect()) == sort_rows(
        (*group_key, *totals) for group_key, totals in expected.items()
    )

    rows_before_compaction = sort_rows(ledger.documents().collect())
    ledger.compact()
    assert sort_rows(ledger.documents().collect()) == rows_before_compaction


def test_upsert_affects_one_tokenizer_and_delete_affects_all(
    spark, tmp_path, vocabulary
):
    ledger = TokenLedger(spark, str(tmp_path))
    other_vocabulary = Vocabulary.load("word_bpe_49k.json")
    ledger.apply("nothing", vocabulary, make_batch_df(spark, []))
    assert ledger.totals().isEmpty()
    ledger.apply("one", vocabulary, make_batch_df(spark, [(1, "a b", "web", "en")]))
    ledger.apply(
        "other", other_vocabulary, make_batch_df(spark, [(1, "a b c", "web", "en")])
    )
    assert dict(ledger.totals().select("tokenizer", "n_tokens").collect()) == {
        vocabulary.version: 2,
        other_vocabulary.version: 3,
    }
    ledger.apply(
        "delete", vocabulary, deletes=make_batch_df(spark, [(1, None, None, None)])
    )
    assert ledger.totals().isEmpty()
