"""Queries that run the corpus operators on a data directory with production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url,
html) and `embeddings` (vec_id, embedding, label). Large outputs are reported as digests so runs can
be compared. Tokenizer files are read from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import (
    bpe,
    identifiers,
    language,
    lm_scoring,
    main_text,
    packing,
    pii,
    simhash,
    subspace_join,
    top_k,
    warc,
    word_tokens,
)
from tickflow.sources.tables import table_path
from tickflow.sources.workspace import new_shared_path

SEQUENCE_TOKENS = 4096
END_ID = 1


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document, append EOS and split into pieces that fit a training sequence."""
    tokenizer_path = _tokenizer_file(tokenizer_dir, "word_bpe_49k.json")
    token_ids = word_tokens.encode(docs.sparkSession, "text", tokenizer_path)
    return packing.split_into_pieces(
        docs, token_ids, SEQUENCE_TOKENS, END_ID
    ).withColumn("ids_crc32", F.crc32("token_ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The `held_out` rows can be used to evaluate accuracy."""
    docs = read(spark, data_dir, "documents")
    predictions = language.identify(
        docs, language.train(docs.where(~_language_holdout()))
    )
    return predictions.select(
        "doc_id", _language_holdout().alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    vocabulary = bpe.load_vocabulary(
        _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json")
    )
    docs = read(spark, data_dir, "documents")
    tokenized = docs.select(
        "doc_id", bpe.round_trip(spark, "text", vocabulary).alias("coded")
    )
    return tokenized.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("coded.ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read(spark, data_dir, "pages")
    texts = main_text.extract(pages, main_text.host_paths(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, formatted as `kind:start:end`.

    The per-kind counts and `base_sha256` cover strict rule matches only. `spans` also includes the
    `n_learned` spans detected only from context.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    rule_spans = filter_spans(*identifiers.KINDS)
    return pii.find_spans(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifiers.KINDS
        ),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(rule_spans)).cast("long").alias("n_learned"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive in the shared directory and read back record metadata."""
    archive_dir = new_shared_path(spark, "warc")
    warc.write(read(spark, data_dir, "pages"), archive_dir)
    records = warc.read(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and cluster (Hamming distance <= 4)."""
    clusters = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in 4096-token training sequences."""
    pieces = tokenize_into_pieces(read(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on 90% of the corpus."""
    return lm_scoring.score_texts(read(spark, data_dir, "documents"), _fold_id(10) == 0)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and are linked by cosine similarity >= 0.98."""
    return subspace_join.near_duplicates(read(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th ID, excluding self-matches."""
    vector = top_k.quantize("embedding", 1024).alias("vector")
    vectors = read(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.search(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _language_holdout() -> Column:
    """Return the holdout predicate. Documents with a null ID have no fold and are held out."""
    return F.coalesce(_fold_id(4) == 2, F.lit(True))


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> Path:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(directory, filename)
