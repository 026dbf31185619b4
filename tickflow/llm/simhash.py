"""Near-duplicate text detection using SimHash (Charikar, 2002) and Hamming distance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm import batches
from tickflow.llm.forest import with_components
from tickflow.llm.hamming_trie import spanning_links
from tickflow.llm.words import normalize_text, text_or_empty
from tickflow.operators.joins import join_lookup
from tickflow.sources.workspace import materialize_to_parquet

_SEED = 42
# Maximum number of shingles per batch that cannot overflow the 16-bit counters.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the SimHash as a long: the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts.
    Text shorter than a shingle is treated as one shingle. Null text or text with no words yields 0.
    """

    def fingerprint_text(normalized: bytes) -> bytes:
        if not normalized:
            return bytes(8)
        spaces = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
        stops = np.append(spaces[shingle_words - 1 :], len(normalized))
        starts = np.append(0, spaces[: len(stops) - 1] + 1)
        bit_counts = np.zeros(64, np.int64)
        digest = xxhash.xxh64_intdigest
        for offset in range(0, len(stops), _SHINGLE_BATCH_SIZE):
            batch_slice = slice(offset, offset + _SHINGLE_BATCH_SIZE)
            spans = zip(starts[batch_slice].tolist(), stops[batch_slice].tolist())
            hashes = np.array(
                [digest(normalized[start:stop], _SEED) for start, stop in spans], "<u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
            )
        return np.packbits(2 * bit_counts > len(stops)).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        normalized = normalize_text(texts).cast(pa.binary()).to_pylist()
        return pa.array(
            np.frombuffer(b"".join(map(fingerprint_text, normalized)), "<i8")
        )

    return batches.map_slices(fingerprint_batch, text_or_empty(text), "long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Return `fingerprint` and `component_id` (see `group`) for each row of `doc_id` and `text`."""
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group(materialize_to_parquet(fingerprints, "fingerprints"), distance)


def group(
    fingerprints: DataFrame, distance: int = 4, keys_per_node: int = 50_000
) -> DataFrame:
    """Add `component_id` to each row of `doc_id` and `fingerprint`: the minimum ID in its connected
    component, where edges link fingerprints that differ in at most `distance` bits.

    Fingerprints are deduplicated before the search, but duplicate rows are kept in the output. A
    row with a null ID adds no edges: it gets the component of an identical fingerprint, or null.
    """
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").cast("long").alias("node")
    )
    distinct = materialize_to_parquet(distinct.dropna(), "distinct-fingerprints")
    edges = spanning_links(
        distinct.withColumnRenamed("fingerprint", "key"), distance, keys_per_node
    )
    components = materialize_to_parquet(
        with_components(distinct, edges).drop("node"), "fingerprint-groups"
    )
    joined = join_lookup(fingerprints, components, ["fingerprint"], "doc_id")
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each component, preserving all columns.

    For duplicate IDs, only the row whose text sorts first is kept. Rows with a null ID are dropped.
    """
    components = near_duplicates(docs, shingle_words, distance)
    canonical_ids = components.where(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    canonical_docs = docs.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        canonical_docs.select("row", row_number.alias("place"))
        .where(F.col("place") == 1)
        .select("row.*")
    )
