"""Corpus jobs that read a Parquet directory and write to a new one. Output is never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.jobs import Report, report
from tickflow.llm import (
    bpe,
    language,
    lm_scoring,
    main_text,
    packing,
    pii,
    simhash,
    subspace_join,
    top_k,
    warc,
)


def keep_languages(
    spark: SparkSession, source: str, output: str, above: float = 0.5
) -> Report:
    """Train a language classifier on documents with a `lang` label, then filter by confidence."""
    docs = spark.read.parquet(source)
    identified_docs = language.filter_identified(docs, language.train(docs), above)
    return _write_and_report("keep_languages", docs, identified_docs, output)


def tokenize(spark: SparkSession, source: str, output: str, tokenizer: str) -> Report:
    """Encode each document's `text` as token `ids` using a byte-level BPE tokenizer file."""
    docs = spark.read.parquet(source)
    ids = bpe.encode(spark, "text", bpe.load_vocabulary(tokenizer))
    return _write_and_report(
        "tokenize", docs, docs.select("doc_id", ids.alias("ids")), output
    )


def extract_text(spark: SparkSession, source: str, output: str) -> Report:
    """Extract the main article text from each page's `html`."""
    pages = spark.read.parquet(source)
    texts = main_text.extract(pages, main_text.host_paths(pages))
    return _write_and_report("extract_text", pages, texts, output)


def redact(
    spark: SparkSession,
    source: str,
    output: str,
    bootstrap: pii.BootstrapSettings = pii.BootstrapSettings(),
) -> Report:
    """Replace PII in each document's `text` with a type placeholder and recompute `n_chars`."""
    docs = spark.read.parquet(source)
    redacted = pii.redact(
        docs, bootstrap, "n_chars" if "n_chars" in docs.columns else None
    )
    return _write_and_report("redact", docs, redacted, output)


def archive_pages(
    spark: SparkSession, source: str, output: str, layout: warc.Layout = warc.Layout()
) -> Report:
    """Write pages as a WARC archive, and return its manifest."""
    manifest = warc.write(spark.read.parquet(source), output, layout)
    return report("archive_pages", manifest, files=manifest.count())


def drop_duplicates(
    spark: SparkSession,
    source: str,
    output: str,
    shingle_words: int = 4,
    distance: int = 4,
) -> Report:
    """Deduplicate documents, keeping one per cluster of near-duplicate texts."""
    docs = spark.read.parquet(source)
    deduplicated = simhash.drop_near_duplicates(docs, shingle_words, distance)
    return _write_and_report("drop_duplicates", docs, deduplicated, output)


def pack(
    spark: SparkSession,
    source: str,
    output: str,
    capacity: int = 4096,
    end_id: int = 50256,
) -> Report:
    """Pack the `ids` of tokenized documents into training sequences."""
    docs = spark.read.parquet(source)
    chunks = packing.split_into_pieces(
        docs, F.coalesce("ids", F.array()), capacity, end_id
    )
    return _write_and_report(
        "pack", docs, packing.assemble_sequences(packing.pack(chunks, capacity)), output
    )


def score_texts(
    spark: SparkSession, source: str, output: str, folds: int = 10, depth: int = 4
) -> Report:
    """Train language models with one fold held out, then score every document."""
    docs = spark.read.parquet(source)
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    return _write_and_report(
        "score_texts", docs, lm_scoring.score_texts(docs, held_out, depth), output
    )


def group_embeddings(
    spark: SparkSession, source: str, output: str, cosine: float = 0.98
) -> Report:
    """Cluster near-duplicate embeddings within each label."""
    embeddings = spark.read.parquet(source)
    return _write_and_report(
        "group_embeddings",
        embeddings,
        subspace_join.near_duplicates(embeddings, cosine),
        output,
    )


def search_embeddings(
    spark: SparkSession,
    source: str,
    output: str,
    queries: str,
    k: int = 10,
    scale: int = 1024,
) -> Report:
    """Find the top `k` neighbors of each query embedding by inner product, excluding itself."""
    vector = top_k.quantize("embedding", scale).alias("vector")
    query_df, corpus_df = (
        spark.read.parquet(path).select("vec_id", vector) for path in (queries, source)
    )
    return _write_and_report(
        "search_embeddings", corpus_df, top_k.search(query_df, corpus_df, k), output
    )


def _write_and_report(
    job_name: str, input_df: DataFrame, result_df: DataFrame, output: str
) -> Report:
    result_df.write.parquet(output)
    written_df = result_df.sparkSession.read.parquet(output)
    return report(
        job_name, written_df, rows_in=input_df.count(), rows_out=written_df.count()
    )


COMMANDS = {
    "archive-pages": archive_pages,
    "extract-text": extract_text,
    "keep-languages": keep_languages,
    "drop-duplicates": drop_duplicates,
    "redact": redact,
    "score-texts": score_texts,
    "tokenize": tokenize,
    "pack": pack,
    "group-embeddings": group_embeddings,
    "search-embeddings": search_embeddings,
}
