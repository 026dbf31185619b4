"""Test the byte-level and word-level encoders against the `tokenizers` library."""

from __future__ import annotations

import hashlib
import random

import pytest
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tests.helpers import data_dir, make_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, sample_texts, tokenizer_file
from tickflow.llm import bpe, queries, word_tokens

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(tokenizer_file(BYTE_LEVEL))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    fragments = [
        *"aAbe st'.,!<|-=_\n\t 19é中 ̸́🙂",
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
    ]
    letters = [chr(code) for code in range(0x32000) if chr(code).isalpha()]
    return [*EDGE_CASE_TEXTS, *sample_texts(), *random_texts, " a".join(letters[::7])]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    encodings = load_reference_tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_byte_level_ids_match_reference_and_round_trip(spark, vocabulary, texts):
    encoded_df = make_docs_df(spark, texts, "ids").withColumn(
        "ids", bpe.encode(spark, "text", vocabulary)
    )
    result_df = encoded_df.select(
        "doc_id", "ids", bpe.decode(spark, "ids", vocabulary).alias("text")
    )
    expected = zip(reference_token_ids(BYTE_LEVEL, texts), texts)
    for (_, *actual), (ids, text) in zip(
        sorted(collect_tuples(result_df)), expected, strict=True
    ):
        assert actual == [ids, text or ""]


def test_word_level_ids_match_reference(spark, texts):
    ids = word_tokens.encode(spark, "text", tokenizer_file(WORD_LEVEL)).alias("ids")
    actual = sorted(collect_tuples(make_docs_df(spark, texts).select("doc_id", ids)))
    for (doc_id, ids), expected in zip(
        actual, reference_token_ids(WORD_LEVEL, texts), strict=True
    ):
        assert ids == expected, texts[doc_id]


def test_decode_matches_reference_for_arbitrary_ids(spark, vocabulary):
    rng = random.Random(2)
    rows = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(12)]
        for _ in range(300)
    ]
    ids_df = make_df(
        spark, [(row,) for row in [*rows, None, [None, -1, 0]]], "ids array<int>"
    )
    decoded = [
        text
        for (text,) in collect_tuples(
            ids_df.select(bpe.decode(spark, "ids", vocabulary))
        )
    ]
    assert decoded == [
        *load_reference_tokenizer(BYTE_LEVEL).decode_batch(
            rows, skip_special_tokens=False
        ),
        "",
        "!",
    ]


@pytest.mark.parametrize("seed", range(20))
def test_prefix_encoder_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 40:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    ids = {
        token: token_id
        for token_id, token in enumerate(sorted({*ByteLevel.alphabet(), *tokens}))
    }
    encoder = bpe.PrefixEncoder(bpe.Vocabulary(ids, merges, {}))
    reference_bpe = BPE(ids, merges)
    for _ in range(300):
        word = "".join(rng.choices(tokens, k=rng.randrange(1, 8)))
        assert encoder.encode(word) == [
            token.id for token in reference_bpe.tokenize(word)
        ]


def test_token_round_trip_digests_match_reference(spark):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = enumerate(
        zip(reference_token_ids(BYTE_LEVEL, sample_texts()), sample_texts())
    )
    expected = [
        (i, len(ids), digest(",".join(map(str, ids))), digest(text))
        for i, (ids, text) in docs
    ]
    assert (
        sorted(collect_tuples(queries.token_round_trip(spark, data_dir("sf0.001"))))
        == expected
    )


def test_rejects_wrong_tokenizer_type(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(tokenizer_file(WORD_LEVEL))
    with pytest.raises(ValueError, match="word by word"):
        word_tokens.encode(spark, "text", tokenizer_file(BYTE_LEVEL))
