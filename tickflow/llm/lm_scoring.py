"""Score texts with a byte-level context-tree model and a word-level unigram baseline.

Both models operate on a text's words, with A-Z lowercased, followed by an end-of-sequence (EOS)
marker. Counts are aggregated over the whole corpus and stay in Spark tables. For scoring, a bounded
set of frequent words and n-grams is broadcast. The rest are looked up with an exact join, which has
no hot keys because they are all rare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha1

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm import batches
from tickflow.llm.context_tree import gram_log_probabilities
from tickflow.llm.words import normalize_text, text_or_empty
from tickflow.sources.workspace import materialize_to_parquet

# This byte never occurs in UTF-8. It serves as the EOS marker and left-pads each text's context.
_BOUNDARY_BYTE = 0xFF
# Longer words are replaced by their hash to bound the key size.
_MAX_WORD_LENGTH = 64
# Maximum number of n-grams materialized at once, regardless of text length.
_WINDOW = 2 * batches.SLICE_SIZE
_PARTIAL_SCORES_SCHEMA = (
    "struct<n_tokens: long, n_bytes: long, n_known: long, base_score: double, score: double, "
    "rare_words: array<string>, rare_grams: array<long>>"
)


def score_texts(
    docs: DataFrame,
    held_out: Column,
    depth: int = 4,
    smoothing: float = 0.1,
    common_keys: int = 2**21,
) -> DataFrame:
    """Train on the rows that are not `held_out`, and score the `text` of every row.

    Returns `doc_id`, `held_out`, `n_tokens` (words plus EOS), `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (unigram log10 probability with additive `smoothing`), `score`
    (from context trees of `depth` bytes) and `bits_per_byte` (counting EOS as one byte).

    At most `common_keys` words and as many n-grams are broadcast; this does not affect the result.
    Null or empty texts consist of EOS only. Duplicate rows are each used in training and scoring.
    A null `held_out` is treated as true. With no training rows, every byte costs eight bits.
    """
    if not 0 <= depth <= 7:
        raise ValueError("a byte and its context must fit in 64 bits")
    held_out = F.coalesce(held_out, F.lit(True)).alias("held_out")
    texts = docs.select("doc_id", held_out, text_or_empty("text").alias("text"))
    partial_counts = texts.drop("doc_id").mapInArrow(
        lambda text_batches: _count(text_batches, depth),
        "word string, gram long, seen long, learned long",
    )
    sums = F.sum("seen").alias("seen"), F.sum("learned").alias("learned")
    counts = materialize_to_parquet(
        partial_counts.groupBy("word", "gram").agg(*sums), "model-counts"
    )

    is_word = F.col("word").isNotNull()
    train_tokens, vocab_size, total_words, total_ngrams = counts.agg(
        *(
            F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
            for condition, value in [
                (is_word, F.col("learned")),
                (is_word & (F.col("learned") > 0), 1),
                (is_word, F.col("seen")),
                (~is_word, F.col("seen")),
            ]
        )
    ).first()
    probability = (F.col("learned") + smoothing) / (
        train_tokens + smoothing * (vocab_size + 1)
    )
    is_known = (F.col("learned") > 0).cast("long").alias("n_known")
    words = counts.where(is_word).select(
        "word", "seen", is_known, F.log10(probability).alias("base_score")
    )
    ngrams = counts.where(~is_word).drop("word")
    log_probs = gram_log_probabilities(ngrams, depth).toDF("gram", "score")
    ngrams = materialize_to_parquet(ngrams.join(log_probs, "gram"), "gram-scores")

    broadcast_tables = (
        table.where(F.col("seen") >= total / common_keys).toArrow()
        for table, total in [(words, total_words), (ngrams, total_ngrams)]
    )
    scorer = batches.broadcast_per_worker(
        docs.sparkSession, _CommonScorer, *broadcast_tables, depth
    )
    partial_scores = batches.map_slices(
        lambda batch: scorer.value.score(batch), F.col("text"), _PARTIAL_SCORES_SCHEMA
    )
    scored = texts.select("doc_id", "held_out", partial_scores.alias("parts"))
    row_id = F.monotonically_increasing_id().alias("row")
    scored = materialize_to_parquet(
        scored.select(row_id, "doc_id", "held_out", "parts.*"), "text-scores"
    )
    scored = _add_rare_scores(scored, words, ngrams)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-F.col("score") / F.col("n_bytes") / math.log10(2)).alias("bits_per_byte"),
    )


def _add_rare_scores(
    scored: DataFrame, words: DataFrame, ngrams: DataFrame
) -> DataFrame:
    """Join the words and n-grams that were not broadcast and add their scores to each row's totals."""
    totals = scored
    lookups = ("word", words, ["n_known", "base_score"]), ("gram", ngrams, ["score"])
    for join_key, lookup_df, score_columns in lookups:
        rare_scores = scored.select(
            "row", F.explode(f"rare_{join_key}s").alias(join_key)
        ).join(lookup_df, join_key)
        sums = rare_scores.groupBy("row").agg(
            *(F.sum(name).alias(f"rare_{name}") for name in score_columns)
        )
        updated_columns = {
            name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
            for name in score_columns
        }
        totals = totals.join(sums, "row", "left").withColumns(updated_columns)
    return totals


def _tokenize(normalized: pa.Array) -> pa.ListArray:
    """Split each text into words and append an empty string as the EOS token."""
    with_eos = pc.if_else(
        pc.equal(normalized, ""), "", pc.binary_join_element_wise(normalized, "", " ")
    )
    tokens = pc.split_pattern(with_eos, " ")
    words = tokens.flatten()
    is_long = pc.greater(pc.binary_length(words), _MAX_WORD_LENGTH)
    if not is_long.true_count:
        return tokens
    # The leading space prevents a digest from colliding with a real word.
    digests = [
        f" {sha1(word.encode()).hexdigest()}"
        for word in words.filter(is_long).to_pylist()
    ]
    return pa.ListArray.from_arrays(
        tokens.offsets, pc.replace_with_mask(words, is_long, digests)
    )


def _grams(normalized: pa.Array, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield windows of the n-grams ending at each byte and EOS, with window-relative text offsets."""
    offsets = batches.get_offsets(normalized)
    data = np.insert(batches.get_data_bytes(normalized), offsets[1:], _BOUNDARY_BYTE)
    offsets = offsets + np.arange(len(offsets))
    padded = np.append(np.full(7, _BOUNDARY_BYTE, np.uint8), data)
    sliding_view = np.ndarray(len(data), ">u8", padded, strides=1)
    for start in range(0, len(data), _WINDOW):
        ngrams = sliding_view[start : start + _WINDOW].astype(np.uint64)
        for pos in range(depth):
            pad_indices = offsets[:-1][np.diff(offsets) > pos] + pos - start
            pad_indices = pad_indices[(pad_indices >= 0) & (pad_indices < len(ngrams))]
            ngrams[pad_indices] |= np.uint64(2**64 - 256 ** (pos + 1))
        ngrams &= np.uint64(256 ** (depth + 1) - 1)
        yield ngrams.view(np.int64), np.clip(offsets - start, 0, len(ngrams))


def _count(
    text_batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    column_names = ["word", "gram", "seen", "learned"]
    for batch in text_batches:
        for held_out in (False, True):
            texts = batch["text"].filter(pc.equal(batch["held_out"], held_out))
            for row_slice in batches.iter_slices(texts):
                normalized = normalize_text(texts[row_slice])
                weight = int(not held_out)
                words, counts = _tokenize(normalized).flatten().value_counts().flatten()
                null_ngrams = pa.nulls(len(counts), pa.int64())
                yield pa.record_batch(
                    [words, null_ngrams, counts, pc.multiply(counts, weight)],
                    column_names,
                )
                for window, _ in _grams(normalized, depth):
                    ngrams, counts = pa.array(window).value_counts().flatten()
                    null_words = pa.nulls(len(counts), pa.string())
                    yield pa.record_batch(
                        [null_words, ngrams, counts, pc.multiply(counts, weight)],
                        column_names,
                    )


class _CommonScorer:
    """Computes partial scores from the broadcast words and n-grams, and lists the unmatched keys."""

    def __init__(self, words: pa.Table, ngrams: pa.Table, depth: int) -> None:
        self._depth = depth
        self._words = pd.Index(words["word"].to_numpy(), object)
        self._grams = pd.Index(ngrams["gram"].to_numpy())
        # Missing keys get index -1, which selects the appended zero.
        self._known = np.append(words["n_known"].to_numpy(), 0)
        self._word_scores = np.append(words["base_score"].to_numpy(), 0)
        self._gram_scores = np.append(ngrams["score"].to_numpy(), 0)

    def score(self, texts: pa.Array) -> pa.StructArray:
        normalized = normalize_text(texts)
        tokens = _tokenize(normalized)
        encoded = tokens.flatten().dictionary_encode()
        word_offsets = batches.get_offsets(tokens)
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_indices = self._words.get_indexer(unique_words)[encoded.indices.to_numpy()]
        rare_word_positions = np.flatnonzero(word_indices < 0)

        score, rare_ngrams, rare_offsets = 0, [], 0
        for ngrams, offsets in _grams(normalized, self._depth):
            ngram_indices = self._grams.get_indexer(ngrams)
            score += batches.segment_sums(self._gram_scores[ngram_indices], offsets)
            rare_ngrams.append(ngrams[ngram_indices < 0])
            rare_offsets += np.searchsorted(np.flatnonzero(ngram_indices < 0), offsets)
        fields = {
            "n_tokens": np.diff(word_offsets),
            "n_bytes": np.diff(batches.get_offsets(normalized)) + 1,
            "n_known": batches.segment_sums(
                self._known[word_indices], word_offsets
            ).astype(np.int64),
            "base_score": batches.segment_sums(
                self._word_scores[word_indices], word_offsets
            ),
            "score": score,
            "rare_words": pa.ListArray.from_arrays(
                np.searchsorted(rare_word_positions, word_offsets),
                tokens.flatten().take(rare_word_positions),
            ),
            "rare_grams": pa.ListArray.from_arrays(
                rare_offsets, np.concatenate(rare_ngrams)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))
