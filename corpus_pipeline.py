"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Results
are materialized as Parquet in shared storage, so losing an executor does not recompute earlier
stages. All stages but the last preserve the input schema, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.llm import language, packing, pii, queries, simhash
from tickflow.sources.workspace import materialize_to_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that are null, contain no letters, or are not mostly in one known language.

    The model is trained on the input; a null `lang` only excludes a row from training. If no row is
    labelled, every text containing a letter is kept. Duplicate rows are kept or dropped together.
    """
    return language.filter_identified(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts within SimHash Hamming distance 4, keeping the lowest ID in each group.

    Null and empty texts form one group. Rows with a null ID are dropped.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with type placeholders and update `n_chars`. Rows without PII are unchanged."""
    return pii.redact(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each text, with its `token_ids` and position in a sequence.

    A null or empty text produces a single piece containing only the end-of-text token.
    """
    return packing.pack(queries.tokenize_into_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
