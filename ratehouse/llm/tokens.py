"""Encode text as token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LONG_RUN_BYTES = 1024


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialized with each task, so executors don't need the file."""

    name: str
    definition: str = field(repr=False)

    @classmethod
    def load(
        cls, name: str = DEFAULT_TOKENIZER, tokenizer_dir: str | None = None
    ) -> Vocabulary:
        """Read a tokenizer file from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
        return cls(path.stem, path.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """The name plus a digest of the definition, so editing the file produces a new version."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )


class Encoder:
    """Encodes text inside a task, without truncation or added special tokens.

    Plain byte-level BPE uses ``tiktoken``, which produces the same ids several times faster.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        spec = json.loads(vocabulary.definition)
        self._definition = vocabulary.definition
        self._added = [token["content"].encode() for token in spec["added_tokens"]]
        self._ranks = (
            _build_byte_ranks(spec["model"]) if _is_plain_byte_bpe(spec) else None
        )

    def encode(self, text: bytes) -> np.ndarray:
        decoded_text = text.decode(errors="replace")
        if (
            self._ranks
            and not _has_long_run(text)
            and not any(token in text for token in self._added)
        ):
            return self._merger.encode_to_numpy(decoded_text, disallowed_special=())
        return np.array(
            self._tokenizer.encode(decoded_text, add_special_tokens=False).ids, TOKEN_ID
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "own",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_plain_byte_bpe(spec: dict) -> bool:
    """Check whether the tokenizer only splits on the standard pattern and then merges in token id order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or spec["normalizer"]
    ):
        return False
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(options)
    ):
        return False
    return all(
        a < b for a, b in pairwise(map(model["vocab"].get, _get_merged_tokens(model)))
    )


def _get_merged_tokens(model: dict) -> list[str]:
    return ["".join(merge).replace(" ", "") for merge in model["merges"]]


def _build_byte_ranks(model: dict) -> dict[bytes, int]:
    """Map token bytes to ranks. The file encodes non-printable bytes as characters starting at U+0100."""
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    codepoint_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    tokens = [
        token for token in model["vocab"] if len(token) == 1
    ] + _get_merged_tokens(model)
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _has_long_run(text: bytes) -> bool:
    """Check for a word or whitespace run long enough that rank-based merging would take quadratic time."""
    chunks = (
        text[end - _LONG_RUN_BYTES : end]
        for end in range(_LONG_RUN_BYTES, len(text), _LONG_RUN_BYTES)
    )
    return any(
        b" " not in chunk or chunk.decode(errors="ignore").isspace() for chunk in chunks
    )
