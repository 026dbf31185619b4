"""Test data and reference implementations shared by the corpus tests."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import data_dir, make_df
from tickflow.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic texts covering null, blank and very long values, and Unicode edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "Two Words",
    "12 34 !? --",
    "  leading and   inner  and trailing \n\n ",
    "it's we'll they'RE don't 'quoted' a's'd",
    "tab\tline\nend\r\n\r\n  x y   z  w 　v\u0085u\x1ct",
    "\x00nul\x00 \x01\x7f",
    "ΣΊΣΥΦΟΣ İstanbul STRASSE ß é J̌ a≠b ǅ ª",
    "Привет, мир! 你好，世界。 مرحبا नमस्ते 🙂🙂 👩‍👩‍👧 𝒜𝒷",
    "a <|endoftext|> b  <|endoftext|><|endoftext|>c<|startoftext|>, <|ENDOFTEXT|> <|endoftext",
    "a" * 20_001,
    "7" * 5_000,
    "word, " * 70_000,
]


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def sample(table: str, scale: str = "sf0.001") -> list[tuple]:
    rows = pq.read_table(table_path(data_dir(scale), table)).to_pylist()
    return [tuple(row.values()) for row in rows]


def sample_texts() -> list[str]:
    return [row[1] for row in sample("documents")]


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def make_docs_df(spark, texts: list[str | None], *conflicting_columns: str):
    docs = make_df(spark, list(enumerate(texts)), "doc_id long, text string")
    return with_conflicting_columns(docs.coalesce(2), *conflicting_columns)


def reference_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
