"""CLI tests for the corpus jobs, using synthetic data."""

from __future__ import annotations

from uuid import uuid4

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import PAGES_SCHEMA, tokenizer_file
from tickflow import cli
from tickflow.llm import jobs, warc


@pytest.fixture
def run(tmp_path):
    """Provide a function that runs a CLI command and returns its output directory."""

    def run_command(command, source, *flags):
        output = f"{tmp_path}/{uuid4().hex}"
        path_args = f"--source={source}", f"--output={output}"
        assert cli.main([command, *path_args, "--show=0", *flags], jobs.COMMANDS) == 0
        return output

    return run_command


@pytest.fixture
def given(spark, tmp_path):
    def write_input(rows, schema):
        make_df(spark, rows, schema).coalesce(1).write.parquet(f"{tmp_path}/given")
        return f"{tmp_path}/given"

    return write_input


def test_converts_documents_to_training_sequences(spark, run, given):
    rows = [
        (1, "write to a@mail.test", "en"),
        (2, "Write to a@mail.test", None),
        (3, "12", None),
    ]
    source = docs_path = given(rows, "doc_id long, text string, lang string")
    for command in ("keep-languages", "drop-duplicates", "redact"):
        docs_path = run(command, docs_path)
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    packed_path = run(
        "pack", run("tokenize", docs_path, f"--tokenizer={tokenizer_path}")
    )
    ((_, doc_ids, _, tokens),) = collect_tuples(spark.read.parquet(packed_path))
    text = Tokenizer.from_file(tokenizer_path).decode(
        np.frombuffer(tokens, "<u4").tolist(), False
    )
    assert (doc_ids, text) == ([1], "write to [EMAIL]<|endoftext|>")

    scores = spark.read.parquet(run("score-texts", source, "--depth=0"))
    assert dict(collect_tuples(scores.select("doc_id", "n_tokens"))) == {
        1: 4,
        2: 4,
        3: 2,
    }


def test_archives_and_extracts_pages_without_overwriting_source(spark, run, given):
    page = 1, "https://a.test/", "<nav>menu</nav><p>story"
    source = given([page], PAGES_SCHEMA)
    archived = warc.read(spark, run("archive-pages", source))
    assert collect_tuples(archived.selectExpr("page_id", "url", "string(payload)")) == [
        page
    ]
    assert collect_tuples(spark.read.parquet(run("extract-text", source))) == [
        (*page[:2], "story")
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        jobs.extract_text(spark, source, source)


def test_groups_and_searches_embeddings(spark, run, given):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.125], 0), (3, [0.0, 1.0], 0)]
    source = given(rows, "vec_id long, embedding array<double>, label int")
    groups = spark.read.parquet(run("group-embeddings", source))
    assert dict(collect_tuples(groups.select("vec_id", "component_id"))) == {
        1: 1,
        2: 1,
        3: 3,
    }
    neighbors = spark.read.parquet(
        run("search-embeddings", source, f"--queries={source}", "--k=1")
    )
    assert dict(collect_tuples(neighbors.select("query_id", "vec_id"))) == {
        1: 2,
        2: 1,
        3: 2,
    }
