"""Byte-level BPE by dynamic programming over prefixes (Berglund and van der Merwe, 2023).

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible:
encoding the pair's text on its own yields the same two tokens. Of all tokens that end a prefix,
exactly one is therefore compatible with the last token of the preceding text. A forward pass stores
that token for every prefix, and backtracking recovers the encoding without replaying any merges.

Encoding and decoding are both column expressions and require no shuffle.
"""

from __future__ import annotations

import codecs
import json
import math
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tickflow.llm import batches
from tickflow.llm.words import (
    TokenCache,
    split_chunks,
    punctuation_boundaries,
    text_or_empty,
)

_BYTES = 256
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    fallback_code_points = iter(range(_BYTES, 2 * _BYTES))
    visible_mask = (
        chr(byte).isprintable() and byte != ord(" ") for byte in range(_BYTES)
    )
    return [
        chr(byte if is_visible else next(fallback_code_points))
        for byte, is_visible in enumerate(visible_mask)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """Token ids, merges in order of priority, and special tokens, which are matched verbatim."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    special_ids: dict[str, int]


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE file in `tokenizers` format. The file is only needed on the driver."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        or any(" " in token["content"] for token in added_tokens)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    return Vocabulary(
        model["vocab"],
        merges,
        {token["content"]: token["id"] for token in added_tokens},
    )


def encode(spark: SparkSession, text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as an array of integer token ids. Null or empty text gives an empty array."""
    codec = batches.broadcast_per_worker(spark, _Codec, vocabulary)
    return batches.map_slices(
        lambda texts: codec.value.encode(texts), text_or_empty(text), "array<int>"
    )


def decode(spark: SparkSession, ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    codec = batches.broadcast_per_worker(spark, _Codec, vocabulary)
    ids_or_empty = F.coalesce(ids, F.array()).cast("array<int>")
    return batches.map_slices(
        lambda id_lists: codec.value.decode(id_lists), ids_or_empty, "string"
    )


def round_trip(
    spark: SparkSession, text: Column | str, vocabulary: Vocabulary
) -> Column:
    """Encode and then decode in one Python worker, returning a struct of `ids` and `text`."""
    codec = batches.broadcast_per_worker(spark, _Codec, vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids)], ["ids", "text"]
        )

    return batches.map_slices(
        encode_and_decode, text_or_empty(text), "struct<ids: array<int>, text: string>"
    )


class PrefixEncoder:
    """Encoder for a single word in the byte alphabet. Tokens are ranked in order of creation."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens = _byte_alphabet()
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._parts: list[tuple[int, int] | None] = [None] * _BYTES
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in vocabulary.merges:
            pair = ranks.get(left), ranks.get(right)
            # A merge is unreachable if an earlier one always crosses the boundary between its parts.
            if None not in pair and self._stay_apart(*pair):
                ranks[left + right] = self._merged[pair] = len(tokens)
                tokens.append(left + right)
                self._parts.append(pair)
        self._ids = [vocabulary.ids[token] for token in tokens]
        self._sizes = list(map(len, tokens))
        self._compatible = lru_cache(2**17)(self._stay_apart)
        self._suffixes = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._suffixes.add_word(token, (rank, len(token)))
        self._suffixes.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the word's token ids in linear time."""
        is_compatible = self._compatible
        last_tokens: list[int] = []
        for end, (token, size) in self._suffixes.iter(word):
            if end == len(last_tokens) and (
                size > end or is_compatible(last_tokens[end - size], token)
            ):
                last_tokens.append(token)
        ids, end = [], len(word)
        while end:
            token = last_tokens[end - 1]
            ids.append(self._ids[token])
            end -= self._sizes[token]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge across the boundary between the two tokens takes priority.

        Undoes the merges at the boundary, latest first, and checks each resulting pair.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < _BYTES:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # For merges of equal rank, the leftmost is applied first.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False


class _Codec:
    """Codec that splits text into chunks no token can span and encodes each distinct chunk once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._words = PrefixEncoder(vocabulary)
        self._alphabet = "".join(_byte_alphabet())
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._special_ids = vocabulary.special_ids
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._starts_word = np.ones(_BYTES, bool)
        self._starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)]
        ] = False
        self._memo = TokenCache(self._encode_chunk)
        self._spellings = _spellings(vocabulary)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data = batches.get_data_bytes(texts)
        offsets = batches.get_offsets(texts)
        is_boundary = punctuation_boundaries(data, self._special_ids)
        space_indices = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_indices] = self._starts_word[data[space_indices + 1]]
        return self._memo.encode(split_chunks(data, offsets, is_boundary))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = batches.get_offsets(tokens)[batches.get_offsets(id_lists)]
        texts = batches.array_from_bytes(
            batches.get_data_bytes(tokens), offsets, pa.binary()
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk.removeprefix(" ").isalpha() and not self._specials.search(chunk):
            word = codecs.charmap_decode(chunk.encode(), "strict", self._alphabet)[0]
            return array("i", self._words.encode(word)).tobytes()
        ids = []
        for part in self._specials.split(chunk):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
            else:
                for word, _ in self._split(part):
                    ids += self._words.encode(word)
        return array("i", ids).tobytes()


def _spellings(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
    id_to_bytes = {
        token_id: token.encode() for token, token_id in vocabulary.special_ids.items()
    }
    for token, token_id in vocabulary.ids.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
    )
