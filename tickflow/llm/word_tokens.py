"""Encode text with a `tokenizers` tokenizer that drops whitespace and splits on punctuation."""

from __future__ import annotations

import string
from array import array
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tickflow.llm import batches
from tickflow.llm.words import (
    TokenCache,
    split_chunks,
    punctuation_boundaries,
    split_words,
    text_or_empty,
)

# End of the Latin code point range. These letters normalize independently of adjacent characters.
_LATIN_END = 0x250


def encode(
    spark: SparkSession, text: Column | str, tokenizer_file: str | Path
) -> Column:
    """Encode the full text as token ids, adding no special tokens. Null or empty text gives `[]`."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    if _pre_tokenize(tokenizer, string.whitespace) or any(
        _pre_tokenize(tokenizer, f"a{char}") != ["a", char]
        for char in string.punctuation
    ):
        raise ValueError(
            f"{tokenizer_file} does not encode word by word; try bpe.encode"
        )
    encoder = batches.broadcast_per_worker(spark, _WordEncoder, tokenizer_json)
    return batches.map_slices(
        lambda texts: encoder.value.encode(texts), text_or_empty(text), "array<int>"
    )


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize text into the words passed to the tokenizer's model."""
    normalized = (
        tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    )
    if not tokenizer.pre_tokenizer:
        return [normalized]
    return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]


class _WordEncoder:
    """Encoder that caches token ids per word. Latin-only words go directly to the model."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._specials = list(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._spellings = {
            ord(letter): words[0][1:-1]
            for letter in filter(str.isalpha, map(chr, range(_LATIN_END)))
            if len(words := _pre_tokenize(self._tokenizer, f"a{letter}a")) == 1
        }
        special_first_chars = {token[0] for token in self._specials}
        self._letters = set(map(chr, self._spellings)) - special_first_chars
        self._memo = TokenCache(self._encode_word)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        data = batches.get_data_bytes(words.flatten())
        word_offsets = batches.get_offsets(words.flatten())
        is_boundary = punctuation_boundaries(data, self._specials)
        is_boundary[word_offsets[word_offsets < len(data)]] = True
        return self._memo.encode(
            split_chunks(data, word_offsets[batches.get_offsets(words)], is_boundary)
        )

    def _encode_word(self, word: str) -> bytes:
        if self._letters.issuperset(word):
            ids = [
                token.id for token in self._tokenize(word.translate(self._spellings))
            ]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return array("i", ids).tobytes()
