"""Main text extraction from web pages using per-host voting on DOM paths.

The first pass scores each page's containers and votes for the tag-and-class path of the best one.
Spark aggregates the votes by host. The second pass extracts text using the host's winning paths,
which corrects pages whose article is shorter than another section of the page.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.columns import alias_columns
from tickflow.llm import batches
from tickflow.llm.html_blocks import Block, Element, parse_blocks
from tickflow.llm.words import text_or_empty
from tickflow.operators.joins import join_lookup
from tickflow.sources.workspace import materialize_to_parquet

# Decay factor applied to a block's score at each successive ancestor container.
_DEPTH_DECAY = 0.6
# Score weights for an `article` (exempt from depth decay), a container with a content-like name,
# and a form.
_ARTICLE_WEIGHT = 4.0
_NAMED_WEIGHT = 1.5
_FORM_WEIGHT = 0.1
# Penalty per character of link text, and bonus (in characters) for a headline.
_LINK_PENALTY = 1.5
_HEADLINE_BONUS = 100
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def host_paths(
    pages: DataFrame, min_vote_share: float = 0.25, min_votes: int = 2
) -> DataFrame:
    """Return the winning `paths` for each `host`, ranked by votes, from page `url` and `html`.

    A path needs at least `min_vote_share` of its host's votes, which bounds the paths per host
    regardless of page count. Pages with no host or no text do not vote; duplicates each vote.
    """

    def find_best_paths(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [find_best_path(parse_blocks(html)) for html in htmls.to_pylist()],
            pa.string(),
        )

    with_host = pages.select(_extract_host().alias("host"), "html").where(
        F.col("host").isNotNull()
    )
    path = batches.map_slices(find_best_paths, text_or_empty("html"), "string").alias(
        "path"
    )
    votes = materialize_to_parquet(
        with_host.select("host", path).dropna().groupBy("host", "path").count(), "votes"
    )
    totals = votes.groupBy("host").agg(F.sum("count").alias("total"))
    candidates = join_lookup(
        votes.where(F.col("count") >= min_votes), totals, ["host"], "path"
    )
    winners = candidates.where(F.col("count") >= min_vote_share * F.col("total"))
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("count"), "path")))
    return materialize_to_parquet(
        winners.groupBy("host").agg(ranked["path"].alias("paths")), "host-paths"
    )


def extract(pages: DataFrame, paths: DataFrame) -> DataFrame:
    """Return each page's `page_id`, `url` and the `text` at the first match in its host's `paths`.

    Pages with no matching path or no URL fall back to their own best container. Blocks are
    separated by a blank line. Null or empty pages, and those with only boilerplate and links,
    produce an empty string.
    """

    def extract_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row_slice in batches.iter_slices(batch["html"]):
                chunk = batch[row_slice]
                texts = map(
                    main_text, chunk["html"].to_pylist(), chunk["paths"].to_pylist()
                )
                id_columns = chunk.select(["page_id", "url"])
                yield id_columns.append_column("text", pa.array(texts, pa.string()))

    with_host = pages.select(
        "page_id",
        "url",
        *alias_columns(html=text_or_empty("html"), host=_extract_host()),
    )
    schema = pages.select(
        "page_id", "url", F.lit(None).cast("string").alias("text")
    ).schema
    return join_lookup(with_host, paths, ["host"], "page_id").mapInArrow(
        extract_batches, schema
    )


def find_best_path(blocks: list[Block]) -> str | None:
    """Return the path of the container with the top depth-weighted text score (first on ties)."""
    scores: Counter[Element] = Counter()
    for text, link_chars, element in blocks:
        block_score = (
            len(text)
            - _LINK_PENALTY * link_chars
            + _HEADLINE_BONUS * (element.tag == "h1")
        )
        for distance, container in enumerate(element.containers()):
            scores[container] += block_score * _container_weight(container, distance)
    return next((best.path for best, score in scores.most_common(1) if score > 0), None)


def _container_weight(container: Element, distance: int) -> float:
    if container.tag == "article":
        return _ARTICLE_WEIGHT
    if container.tag == "form":
        return _FORM_WEIGHT * _DEPTH_DECAY**distance
    return (_NAMED_WEIGHT if container.named_content else 1) * _DEPTH_DECAY**distance


def main_text(html: str, winners: list[str] | None = None) -> str:
    """Extract text at the first matching path in `winners`, or else at the page's best path."""
    blocks = parse_blocks(html)
    for path in winners or []:
        if text := _extract_container_text(blocks, path):
            return text
    fallback_path = find_best_path(blocks)
    return (
        "" if fallback_path is None else _extract_container_text(blocks, fallback_path)
    )


def _extract_container_text(blocks: list[Block], path: str) -> str:
    """Join the text under `path`, skipping nested insets. A form around the page has no effect."""
    level, prefix = path.count("/"), f"{path}/"
    return "\n\n".join(
        text
        for text, _, element in blocks
        if f"{element.path}/".startswith(prefix) and element.inset_level <= level
    )


def _extract_host() -> Column:
    return F.nullif(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
