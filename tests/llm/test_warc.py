"""Test WARC archives for lossless round trips, deterministic output and safe commits."""

from __future__ import annotations

import gzip
import hashlib
import shutil
from collections import Counter
from itertools import pairwise

import pytest

from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import PAGES_SCHEMA, sample, with_conflicting_columns
from tickflow.llm import warc

LAYOUT = warc.Layout(shard_bytes=40_000, file_bytes=12_000)
COPIED, SMALL = "é" * 500, "x" * 999
# Synthetic pages, including a URL and a payload that imitate WARC headers.
EDGE_CASE_PAGES = [
    *((page_id, f"http://copy.test/{page_id}", COPIED) for page_id in (-5, 70, 99)),
    *((page_id, "http://small.test/", SMALL) for page_id in (71, 72)),
    (70, "http://copy.test/70", COPIED),
    (None, "http://copy.test/", COPIED),
    (73, None, None),
    (74, "", ""),
    (
        75,
        "http://a.test/é x\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n",
    ),
    (76, "http://long.test/", "".join(map(str, range(500_000)))),
]


@pytest.fixture(scope="module")
def spark(session_with):
    """Disable partition coalescing so that a shard split across tasks is detectable."""
    return session_with(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        }
    )


@pytest.fixture(scope="module")
def rows():
    return sample("pages") + EDGE_CASE_PAGES


@pytest.fixture(scope="module")
def archive(spark, rows, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    pages_df = with_conflicting_columns(
        make_df(spark, rows, PAGES_SCHEMA), "digest", "payload", "shard", "original"
    )
    warc.write(pages_df, str(archive_dir), LAYOUT)
    return archive_dir


def files(archive_dir) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in archive_dir.glob("*.warc.gz")}


def test_round_trip(spark, rows, archive):
    def build_expected_record(page_id, html):
        payload = (html or "").encode()
        fields = (
            ("revisit", 99, None)
            if page_id in (-5, 70)
            else ("response", None, payload)
        )
        return (
            page_id,
            *fields[:2],
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            fields[2],
        )

    actual = collect_tuples(warc.read(spark, str(archive)))
    expected = Counter(
        build_expected_record(page_id, html) for page_id, _, html in rows
    )
    assert Counter((page_id, *rest) for page_id, _, *rest in actual) == expected
    urls = {row[0]: row[1] for row in actual}
    assert (urls[0], urls[73]) == (rows[0][1], "about:blank")
    assert urls[75] == "http://a.test/%C3%A9%20x%0D%0AWARC-Type:%20revisit"


def test_manifest_lists_sorted_files_that_roll_by_size(spark, archive):
    manifest = collect_tuples(warc.read_manifest(spark, str(archive)), "file")
    contents = files(archive)
    assert [entry[0] for entry in manifest] == sorted(contents) and not list(
        archive.glob("*.open")
    )
    assert len(contents) > len({name.split("-")[1] for name in contents}) > 1
    for name, record_count, size, digest, *_ in manifest:
        assert (size, digest) == (
            len(contents[name]),
            hashlib.sha256(contents[name]).hexdigest(),
        )
        assert size <= LAYOUT.file_bytes or record_count == 1
        assert gzip.decompress(contents[name]).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
    assert all(previous[5] <= current[4] for previous, current in pairwise(manifest))


def test_retry_with_different_partitioning_writes_identical_bytes(
    spark, rows, archive, tmp_path
):
    (tmp_path / min(files(archive))).write_bytes(
        b"left by an attempt that never committed"
    )
    warc.write(
        make_df(spark, rows[::-1], PAGES_SCHEMA).repartition(5), str(tmp_path), LAYOUT
    )
    assert files(tmp_path) == files(archive)


def test_write_fails_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError):
        warc.write(make_df(spark, [], PAGES_SCHEMA), str(archive))


def test_read_detects_corrupt_record(spark, archive, tmp_path):
    copy_dir = shutil.copytree(archive, tmp_path / "copy")
    name, content = min(files(copy_dir).items())
    (copy_dir / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"200 OK", b"404 NO"))
    )
    with pytest.raises(Exception, match="is damaged"):
        warc.read(spark, str(copy_dir)).count()
