"""PII detection and redaction using strict rules and bootstrapped context patterns.

Identifiers that match a strict rule are the seeds. The words around each mention, whether a seed
or a candidate with a similar format, are its patterns. Spark iteratively propagates confidence
over the pattern-instance graph (Agichtein and Gravano, 2000): a pattern is scored from the
instances it matches, and an instance takes the score of its best pattern. For example,
`call me on _`, learned from international phone numbers, detects a national number, from which
`mobile _` may be learned in turn.

Intermediate tables store hashes and offsets, never raw identifiers or their context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm import batches, identifiers
from tickflow.llm.words import text_or_empty
from tickflow.operators.joins import join_lookup
from tickflow.sources.workspace import materialize_to_parquet

# Appended to the kind of a span detected only from context, e.g. `phone_like`.
LEARNED_SUFFIX = "_like"
SPAN_KINDS = (
    *identifiers.KINDS,
    *(kind + LEARNED_SUFFIX for kind in identifiers.KINDS),
)

_MENTIONS_SCHEMA = (
    "array<struct<start: int, end: int, kinds: array<string>, certain: boolean, "
    "identity: string, patterns: array<string>>>"
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds and limits for pattern bootstrapping.

    A pattern's confidence for a kind is the total confidence of its distinct instances, divided by
    their count plus the smoothing term `doubt`. A pattern is accepted at `least_confidence` or
    above, which by default takes eight seeds with no counterexamples. Bootstrapping stops after
    `rounds` iterations, or when an iteration finds no new instances.
    """

    least_confidence: float = 0.72
    doubt: float = 3.0
    rounds: int = 4


def find_spans(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` (`kind`, `start`, `end`) in its `text`.

    Offsets are in code points. Spans are sorted in `SPAN_KINDS` order, then by start; spans of
    different kinds may overlap. Null, empty or PII-free text has no spans. Duplicate rows get the
    same spans and count only once in bootstrapping.
    """
    keyed = docs.select("doc_id", _text_key().alias("key"))
    joined = join_lookup(keyed, _spans_by_text(docs, settings), ["key"], "doc_id")
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact(
    docs: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace each PII span in `text` with its kind, e.g. `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged, and `length_column` is set to the new length in redacted rows.
    All other rows, including those with null text, are unchanged.
    """

    def mask(column_batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in column_batches:
            for row_slice in batches.iter_slices(texts):
                masked = map(
                    _mask_spans,
                    texts[row_slice].to_pylist(),
                    spans[row_slice].to_pylist(),
                )
                yield pa.array(masked, pa.string())

    candidates = docs.where(_may_contain_pii()).select(
        F.struct("*").alias("row"), _text_key().alias("key")
    )
    joined = join_lookup(
        candidates, _spans_by_text(docs, settings), ["key"], "row.doc_id"
    )
    masked = F.arrow_udf(mask, "string").asNondeterministic()(
        text_or_empty("row.text"), "spans"
    )
    updated_row = F.col("row").withField("text", F.col("masked"))
    if length_column:
        length = F.length("masked").cast(docs.schema[length_column].dataType)
        updated_row = updated_row.withField(length_column, length)
    row = (
        F.when(F.col("spans").isNotNull(), updated_row)
        .otherwise(F.col("row"))
        .alias("row")
    )
    redacted = joined.withColumn("masked", masked).select(row).select("row.*")
    return redacted.union(docs.where(~_may_contain_pii()))


def learn_instances(mentions: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Return each accepted `instance` and `kind` with its `confidence`, which is 1 for seeds."""
    kinds = mentions.select("instance", F.explode("kinds").alias("kind"), "certain")
    kinds = materialize_to_parquet(
        kinds.groupBy("instance", "kind").agg(F.max("certain").alias("seed")), "kinds"
    )
    edges = mentions.select("instance", F.explode("patterns").alias("pattern"))
    edges = materialize_to_parquet(edges.distinct(), "pattern-graph")

    seeds = kinds.where("seed").select(
        "instance", "kind", F.lit(1.0).alias("confidence")
    )
    instances, count = seeds, seeds.count()
    for _ in range(settings.rounds):
        patterns = materialize_to_parquet(
            _reliable_patterns(edges, instances, settings), "patterns"
        )
        matched = join_lookup(edges, patterns, ["pattern"], "instance", "inner")
        best_matches = matched.groupBy("instance", "kind").agg(
            F.max("confidence").alias("confidence")
        )
        learned = best_matches.join(
            kinds.where(~F.col("seed")), ["instance", "kind"], "semi"
        )
        instances = materialize_to_parquet(seeds.unionByName(learned), "instances")
        previous_count, count = count, instances.count()
        if count == previous_count:
            break
    return instances


def _reliable_patterns(
    edges: DataFrame, instances: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return each `pattern` and `kind` whose `confidence` meets the threshold."""
    kinds = list(identifiers.KINDS)
    confidence_aggs = (
        F.max(F.when(F.col("kind") == k, F.col("confidence"))).alias(k) for k in kinds
    )
    graph = join_lookup(
        edges,
        instances.groupBy("instance").agg(*confidence_aggs),
        ["instance"],
        "pattern",
    )
    smoothed_count = F.count("*") + settings.doubt
    scored = graph.groupBy("pattern").agg(
        *((F.sum(kind) / smoothed_count).alias(kind) for kind in kinds)
    )
    per_kind = scored.unpivot("pattern", kinds, "kind", "confidence")
    return per_kind.where(F.col("confidence") >= settings.least_confidence)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    def scan_text(text: str) -> list[dict]:
        return [
            mention._asdict()
            | {
                "identity": identifiers.identity(text, mention),
                "patterns": identifiers.context_patterns(text, mention),
            }
            for mention in identifiers.mentions(text)
        ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(scan_text, texts.to_pylist()), arrow_type)

    arrow_type = batches.to_arrow_data_type(_MENTIONS_SCHEMA)
    mentions = batches.map_slices(
        scan_batch, text_or_empty("text"), _MENTIONS_SCHEMA
    ).alias("found")
    scanned = docs.where(_may_contain_pii()).select(_text_key().alias("key"), mentions)
    hashed_columns = {
        "instance": F.xxhash64("identity"),
        "patterns": F.transform("patterns", lambda pattern: F.xxhash64(pattern)),
    }
    return (
        scanned.select("key", F.inline("found"))
        .withColumns(hashed_columns)
        .drop("identity")
    )


def _spans_by_text(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    mentions = materialize_to_parquet(_extract_mentions(docs), "mentions")
    exploded = mentions.withColumn("kind", F.explode("kinds"))
    instances = learn_instances(mentions, settings)
    accepted = join_lookup(
        exploded.where(~F.col("certain")),
        instances,
        ["instance", "kind"],
        "key",
        "inner",
    )
    best_kind = F.concat(
        F.max(F.struct("confidence", "kind"))["kind"], F.lit(LEARNED_SUFFIX)
    )
    learned = accepted.groupBy("key", "start", "end").agg(best_kind.alias("kind"))
    spans = learned.unionByName(exploded.where("certain").select(*learned.columns))

    rank = F.array_position(F.lit(list(SPAN_KINDS)), F.col("kind")).alias("rank")
    sorted_spans = F.sort_array(F.collect_set(F.struct(rank, "kind", "start", "end")))
    span_array = F.transform(sorted_spans, lambda span: span.dropFields("rank")).alias(
        "spans"
    )
    return materialize_to_parquet(spans.groupBy("key").agg(span_array), "spans")


def _may_contain_pii() -> Column:
    return F.coalesce("text", F.lit("")).rlike(identifiers.PREFILTER_PATTERN)


def _text_key() -> Column:
    """Hash the text into a join key, so null or duplicate IDs cannot cause mismatched spans."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _mask_spans(text: str, spans: list[dict] | None) -> str | None:
    if not spans:
        return None
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += (
                text[cursor : span["start"]],
                f"[{span['kind'].removesuffix(LEARNED_SUFFIX).upper()}]",
            )
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
