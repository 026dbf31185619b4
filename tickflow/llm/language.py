"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary (OOV)
word is scored by the mean log frequency of its known 4-grams, backing off to 3-grams if there are
none, and so on down to single characters. A word is a lowercased run of letters and combining marks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import batches
from tickflow.llm.words import split_words, text_or_empty
from tickflow.operators.joins import join_lookup
from tickflow.sources.workspace import materialize_to_parquet

UNDETERMINED = "und"

# Each n-gram is packed into 64 bits as up to four UTF-16 code units.
_GRAM_LENGTHS = (4, 3, 2, 1)
# A feature unseen in a language is assigned the minimum retained frequency divided by this factor.
_UNSEEN_PENALTY = 10


@dataclass(frozen=True)
class LanguageModel:
    """Languages in descending frequency order, and feature rows (`word` or `gram`, `lang`, `gain`).

    `gain` is a feature's log frequency in a language minus that of an unseen feature.
    """

    languages: list[str]
    features: pa.Table


def train(docs: DataFrame, max_features: int = 4_000_000) -> LanguageModel:
    """Train a model on the full `text` of every document with a non-null `lang`.

    All words and n-grams are counted, then pruned by relative frequency within their language. The
    threshold is set so that at most `max_features` remain. Pruned words back off to n-grams.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty("text").alias("text")
    )
    words = labelled.mapInArrow(_count_words, "lang string, word string, n long")
    words = materialize_to_parquet(
        words.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words"
    )
    ngrams = words.mapInArrow(
        _count_grams, "lang string, length long, gram long, n long"
    )
    ngrams = materialize_to_parquet(
        ngrams.groupBy("lang", "length", "gram").agg(F.sum("n").alias("n")), "grams"
    )
    counts = ngrams.unionByName(
        words.withColumn("length", F.lit(0)), allowMissingColumns=True
    )
    totals = materialize_to_parquet(
        counts.groupBy("lang", "length").agg(F.sum("n").alias("total")), "totals"
    )

    min_frequency = max(totals.count(), 1) / max_features
    frequency = F.col("n") / F.col("total")
    counts_with_totals = join_lookup(
        counts, totals, ["lang", "length"], F.struct("word", "gram"), "inner"
    )
    gain = F.log(frequency * _UNSEEN_PENALTY / min_frequency).alias("gain")
    features = counts_with_totals.where(frequency >= min_frequency).select(
        "word", "gram", "lang", gain, "total"
    )
    table = features.toArrow()
    language_sizes = table.group_by("lang").aggregate([("total", "max")])
    ranked = language_sizes.sort_by(
        [("total_max", "descending"), ("lang", "ascending")]
    )
    return LanguageModel(ranked["lang"].to_pylist(), table.drop_columns("total"))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and its posterior probability `score` per row, keeping duplicates.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties resolve to the language with the most training text.
    """
    prediction = _predict_language(docs.sparkSession, model).alias("verdict")
    return docs.select("doc_id", prediction).select("doc_id", "verdict.*")


def filter_identified(
    docs: DataFrame, model: LanguageModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to rows whose text contains a letter and whose language score exceeds `threshold`.

    The default requires one language to be more probable than all others combined. If the model has
    no languages, every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.where(text_or_empty("text").rlike(r"\p{L}"))
    return docs.where(
        _predict_language(docs.sparkSession, model)["score"] > max(threshold, 0)
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    scorer = batches.broadcast_per_worker(
        spark, _Scorer, model.languages, model.features
    )
    return batches.map_slices(
        lambda texts: scorer.value.classify(texts),
        text_or_empty("text"),
        "struct<lang_pred: string, score: double>",
    )


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words in `tokens` and the index of each word's source token."""
    runs = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+")
    has_letter = pc.match_substring_regex(runs.flatten(), r"\pL")
    token_indices = pc.list_parent_indices(runs).filter(has_letter)
    return runs.flatten().filter(has_letter), token_indices.to_numpy()


def _grams(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of each space-padded word and the index of each n-gram's source word."""
    joined = " " + " ".join(words.to_numpy(zero_copy_only=False)) + " "
    code_units = np.frombuffer(joined.encode("utf-16-le"), np.uint16)
    is_space = code_units == ord(" ")
    count = max(len(code_units) - length + 1, 0)
    ngrams = np.zeros(count, np.int64)
    for offset in range(length):
        ngrams = ngrams << 16 | code_units[offset : offset + count]
    within_word = ~is_space if length == 1 else np.ones(count, bool)
    for offset in range(1, length - 1):
        within_word &= ~is_space[offset : offset + count]
    return ngrams[within_word], np.cumsum(is_space[:count])[within_word] - 1


def _split_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for lang in batch["lang"].unique():
        yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _count_words(labelled: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in labelled:
        for lang, docs in _split_by_language(batch):
            for row_slice in batches.iter_slices(docs["text"]):
                tokens, counts = (
                    split_words(docs["text"][row_slice])
                    .flatten()
                    .value_counts()
                    .flatten()
                )
                words, token_indices = _extract_words(tokens)
                columns = [
                    pa.repeat(lang, len(words)),
                    words,
                    counts.take(token_indices),
                ]
                yield pa.record_batch(columns, ["lang", "word", "n"])


def _count_grams(counted: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in counted:
        for row_slice in batches.iter_slices(batch["word"]):
            for lang, words in _split_by_language(batch[row_slice]):
                for length in _GRAM_LENGTHS:
                    ngrams, word_indices = _grams(words["word"], length)
                    codes, unique_ngrams = pd.factorize(ngrams)
                    counts = np.bincount(
                        codes, words["n"].to_numpy()[word_indices]
                    ).astype(np.int64)
                    key_columns = [
                        pa.repeat(lang, len(unique_ngrams)),
                        np.full(len(unique_ngrams), length),
                    ]
                    column_names = ["lang", "length", "gram", "n"]
                    yield pa.record_batch(
                        [*key_columns, unique_ngrams, counts], column_names
                    )


class _GainMatrix:
    """Sparse feature-by-language matrix of gains for one feature type (`word` or `gram`)."""

    def __init__(self, features: pa.Table, kind: str, languages: list[str]) -> None:
        rows = features.filter(features[kind].is_valid()).sort_by(kind)
        self.keys, sizes = rows[kind].value_counts().flatten()
        self._sizes = sizes.to_numpy()
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._languages = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
        self._gains = rows["gain"].to_numpy()
        self._width = len(languages)

    def totals(
        self, feature_indices: np.ndarray, word_indices: np.ndarray, word_count: int
    ) -> np.ndarray:
        """Sum the gains of the matched features by word and language."""
        sizes = self._sizes[feature_indices]
        entries = batches.concat_ranges(self._starts[feature_indices], sizes)
        flat_indices = (
            np.repeat(word_indices * self._width, sizes) + self._languages[entries]
        )
        sums = np.bincount(flat_indices, self._gains[entries], word_count * self._width)
        return sums.reshape(word_count, self._width).astype(np.float64, copy=False)


class _Scorer:
    def __init__(self, languages: list[str], features: pa.Table) -> None:
        self._names = pa.array([*languages, UNDETERMINED])
        self._words = _GainMatrix(features, "word", languages)
        self._grams = _GainMatrix(features, "gram", languages)
        self._gram_index = pd.Index(self._grams.keys.to_numpy())

    def classify(self, texts: pa.Array) -> pa.StructArray:
        tokens = split_words(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = batches.get_offsets(tokens)
        words, token_indices = _extract_words(encoded.dictionary)

        def sum_per_text(word_weights: np.ndarray | None) -> np.ndarray:
            token_weights = np.bincount(
                token_indices, word_weights, len(encoded.dictionary)
            )
            return batches.segment_sums(token_weights[codes], offsets)

        totals = np.stack(
            [sum_per_text(scores) for scores in self._word_scores(words).T]
        )
        has_word = sum_per_text(None) > 0
        predicted_indices = np.where(has_word, totals.argmax(axis=0), len(totals))
        posterior = has_word / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        fields = [self._names.take(predicted_indices), posterior]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        feature_indices = pc.index_in(words, self._words.keys).fill_null(-1).to_numpy()
        known_indices = np.flatnonzero(feature_indices >= 0)
        oov_indices = np.flatnonzero(feature_indices < 0)
        scores = self._words.totals(
            feature_indices[known_indices], known_indices, len(words)
        )
        for length in _GRAM_LENGTHS:
            if not len(oov_indices):
                break
            ngrams, word_indices = _grams(words.take(oov_indices), length)
            feature_indices = self._gram_index.get_indexer(ngrams)
            feature_indices, word_indices = (
                feature_indices[feature_indices >= 0],
                word_indices[feature_indices >= 0],
            )
            match_counts = np.bincount(word_indices, minlength=len(oov_indices))
            totals = self._grams.totals(feature_indices, word_indices, len(oov_indices))
            scores[oov_indices] = totals / np.maximum(match_counts, 1)[:, None]
            oov_indices = oov_indices[match_counts == 0]
        return scores
