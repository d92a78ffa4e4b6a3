"""Tokenizers that separate pre-tokenization from BPE merging, so the costly merge runs once per distinct pre-token.

A BPE tokenizer first splits text into pre-tokens (roughly words), then merges the bytes of each independently.
Here splitting is vectorized and applied only where the tokenizer is guaranteed to split. The few spans it would
split further, such as contractions, are delegated to it. Token ids therefore match the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from playtrail.llm.buffers import (
    code_points,
    split_at_offsets,
    flatten_to_bytes,
    map_characters,
)

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_NO_LETTER = "\0"

# Normalizers and pre-token pattern used by tokenizers that lowercase words and drop whitespace.
_WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def load_tokenizer(spark: SparkSession, path: str) -> SplitTokenizer:
    """Load a ``tokenizers`` JSON file on the driver and broadcast the tokenizer to executors."""
    config_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(config_json)
    tokenizer_cls = next(
        (
            cls
            for cls in (_ByteLevelPreTokenizer, _LowercaseWordPreTokenizer)
            if cls.fits(config)
        ),
        None,
    )
    if (
        tokenizer_cls is None
        or not all(map(_is_literal_token, config["added_tokens"]))
        or config["model"].get("dropout")
    ):
        raise ValueError(
            f"{path} is neither a byte-level nor a lower-case word tokenizer"
        )
    backend = Tokenizer.from_str(config_json)
    backend.no_padding()
    backend.no_truncation()
    return tokenizer_cls(
        spark.sparkContext.broadcast(backend),
        [token["content"] for token in config["added_tokens"]],
    )


def _is_literal_token(added_token: dict) -> bool:
    """Return whether an added token is matched verbatim, regardless of the surrounding text."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(added_token[option] for option in options) and not re.search(
        r"[\s.,]", added_token["content"]
    )


class SplitTokenizer:
    """A tokenizer whose pre-tokenization and merge steps can run separately in tasks. Adds no BOS or EOS token."""

    def __init__(self, backend: Broadcast, added_tokens: list[str]):
        self._library = backend
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(
            "|".join(map(re.escape, longest_first)).encode() or b"(?!)"
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts as a flat array, with the offsets that delimit each text."""
        data, offsets = flatten_to_bytes(texts)
        starts = np.flatnonzero(self._cuts(data, offsets))
        return split_at_offsets(
            data, starts, pa.string()
        ).dictionary_encode(), np.searchsorted(starts, offsets)

    def encode(self, pre_token: str) -> bytes:
        """Return the token ids of a pre-token, packed as unsigned 32-bit integers."""
        word = self._as_word(pre_token)
        if word is None:
            return array(
                "I", self._library.value.encode(pre_token, add_special_tokens=False).ids
            ).tobytes()
        return array("I", [token.id for token in self._merge(word)]).tobytes()

    def count(self, pre_token: str) -> int:
        """Return the number of tokens in a pre-token."""
        word = self._as_word(pre_token)
        if word is None:
            return len(self._library.value.encode(pre_token, add_special_tokens=False))
        return len(self._merge(word))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of pre-token boundaries, with one entry per byte plus one for the end."""
        raise NotImplementedError

    def _as_word(self, pre_token: str) -> str | None:
        """Normalize a run of letters for the model, bypassing the library's pre-tokenizer; otherwise return None."""
        word = pre_token.translate(self._spellings)
        return (
            word
            if _NO_LETTER not in word and unicodedata.is_normalized("NFC", pre_token)
            else None
        )

    @cached_property
    def _spellings(self) -> _NormalizationCache:
        return _NormalizationCache(self._library.value)

    @cached_property
    def _merge(self):
        return self._library.value.model.tokenize


class _NormalizationCache(dict):
    """A lazily populated translation table from letters and a word's leading space to their normalized forms."""

    def __init__(self, backend: Tokenizer):
        self._library = backend
        self[ord(" ")] = self._first_step(" a")[0].removesuffix("a")

    def __missing__(self, code_point: int) -> str:
        first, *rest = self._first_step(f"a{chr(code_point)}a")
        self[code_point] = (
            first[1:-1] if chr(code_point).isalpha() and not rest else _NO_LETTER
        )
        return self[code_point]

    def _first_step(self, text: str) -> list[str]:
        normalized = (
            self._library.normalizer.normalize_str(text)
            if self._library.normalizer
            else text
        )
        return [
            pre_token
            for pre_token, _ in self._library.pre_tokenizer.pre_tokenize_str(normalized)
        ]


class _ByteLevelPreTokenizer(SplitTokenizer):
    """Splits text into runs of letters, numbers, whitespace or other characters; a space attaches to the next run."""

    @staticmethod
    def fits(config: dict) -> bool:
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        return (
            config["normalizer"] is None
            and expected.items() <= (config["pre_tokenizer"] or {}).items()
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raw = data.tobytes()
        added_spans = [
            match.span()
            for span in pairwise(offsets.tolist())
            for match in self._added.finditer(raw, *span)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(added_spans, np.int64)] = True

        is_lead_byte = (data & 0xC0) != 0x80
        codes = code_points(raw.decode())
        char_classes = map_characters(codes, self._kind, np.uint8)
        is_segment_start = is_boundary[:-1][is_lead_byte]
        starts = is_segment_start.copy()
        maybe_contraction = (codes[:-1] == ord("'")) & (char_classes[1:] == _LETTER)
        starts[1:] |= (
            (char_classes[1:] != char_classes[:-1])
            & (codes[:-1] != ord(" "))
            & ~maybe_contraction
        )
        starts[:-1] |= (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_segment_start[1:]
        )
        is_boundary[:-1][is_lead_byte] = starts
        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        return is_boundary

    def _kind(self, char: str) -> int:
        """Classify a character using the library, whose Unicode version may differ from Python's."""
        split = self._library.value.pre_tokenizer.pre_tokenize_str
        examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
        return next(
            (
                char_class
                for char_class, example in examples.items()
                if len(split(example + char)) == 1
            ),
            _SPACE,
        )


class _LowercaseWordPreTokenizer(SplitTokenizer):
    """Splits text at whitespace and between a letter and a following full stop or comma."""

    @staticmethod
    def fits(config: dict) -> bool:
        first_step, *_ = (config["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        expected = {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        return (
            first_step == expected
            and (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALISERS
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-1] = (data == ord(" ")) | (data == ord("\n"))
        is_boundary[1:] |= data == ord("\n")
        after_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
        is_boundary[1:-1] |= after_letter & (
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[offsets] = True
        return is_boundary
