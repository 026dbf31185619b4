"""Split text into words so that expensive processing runs once per distinct word."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.llm.batches import get_data_bytes, array_from_bytes, get_offsets

_LETTER, _PUNCTUATION = 1, 2


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace. A blank text yields a single empty word."""
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.cast(pa.string())))


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and join each text's words with single spaces."""
    return pc.binary_join(split_words(pc.ascii_lower(texts)), " ")


def punctuation_boundaries(
    data: np.ndarray, special_tokens: Iterable[str]
) -> np.ndarray:
    """Flag ASCII punctuation that follows an ASCII letter, except characters in special tokens."""
    class_lookup = np.zeros(256, np.uint8)
    class_lookup[list(string.ascii_letters.encode())] = _LETTER
    class_lookup[
        list(map(ord, set(string.punctuation).difference(*special_tokens)))
    ] = _PUNCTUATION
    char_classes = class_lookup.take(data)
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = (char_classes[:-1] == _LETTER) & (
        char_classes[1:] == _PUNCTUATION
    )
    return is_boundary


def split_chunks(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> pa.ListArray:
    """Split each text delimited by `offsets`, starting a new chunk where `is_boundary` is set."""
    is_boundary = np.append(is_boundary, True)
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    list_offsets = np.searchsorted(chunk_offsets, offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, array_from_bytes(data, chunk_offsets, pa.string())
    )


class TokenCache:
    """Encodes lists of words as lists of token ids, using a bounded per-word cache.

    `encode_word` returns a word's token ids as packed 32-bit integers.
    """

    def __init__(
        self,
        encode_word: Callable[[str], bytes],
        capacity: int = 500_000,
        max_word_length: int = 32,
    ) -> None:
        self._encode_word = encode_word
        self._capacity = capacity
        self._longest_word = max_word_length
        self._known: dict[str, bytes] = {}

    def encode(self, words: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids of each row's words."""
        dict_encoded = words.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = pa.array(self._ids_of(distinct_words), pa.binary()).take(
            dict_encoded.indices
        )
        offsets = get_offsets(packed_ids)[get_offsets(words)] // 4
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), get_data_bytes(packed_ids).view(np.int32)
        )

    def _ids_of(self, words: list[str]) -> list[bytes]:
        if len(self._known) > self._capacity:
            # Frequent words tend to appear early, so keep the oldest entries and evict the rest.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        packed_ids = list(map(self._known.get, words))
        for i in [i for i, ids in enumerate(packed_ids) if ids is None]:
            word = words[i]
            packed_ids[i] = self._encode_word(word)
            if len(word) <= self._longest_word:
                self._known[word] = packed_ids[i]
        return packed_ids
