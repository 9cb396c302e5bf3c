"""Tests for WARC I/O. All archives, including records embedded in payloads, are synthetic."""

import gzip
import os
from base64 import b32encode
from collections import Counter
from hashlib import sha1
from itertools import accumulate
from pathlib import Path

import pytest

from starmart.llm.queries import warc_round_trip
from starmart.llm.warc import index_pages, read_warc, write_warc
from tests.llm.corpora import random_words, read_stored_rows, table, text_of

SCHEMA = "page_id long, url string, html string"


def record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length:\r\n %d\r\n\r\n%s\r\n\r\n"
        % (
            len(block),
            block,
        )
    )


def expected_index(rows):
    expected = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other_html in rows
            if (other_html or "") == (html or "") and n is not None
        ]
        canonical_id = max(matching_ids, default=None)
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected[
            page_id,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    return expected


def test_sample_round_trip(spark, sample):
    rows = [tuple(page.values()) for page in read_stored_rows(sample, "pages")]
    actual = warc_round_trip(spark, sample).collect()
    assert Counter(row[:5] for row in actual) == expected_index(rows)


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, as_if_large, tmp_path, compress):
    output_dir = str(tmp_path / "a folder")
    embedded_records = "\r\n\r\n" + record(b"fake").decode() * 3
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "u\r\nPage-ID: 9", embedded_records),
        (4, "u", embedded_records),
    ]
    rows += [(5, "u", "é😀"), (5, "u", "é😀"), (5, "v", "é😀"), (None, "u", "é😀")]
    rows += [(6, "u" * 100_000, text_of(random_words(1, 200_000))), (None, "u", "own")]
    rows += [(n, "u", "hot") for n in range(10, 60)]
    files_df = write_warc(
        table(spark, rows, SCHEMA), output_dir, compress=compress, file_bytes=5000
    )
    assert sum(row.records for row in files_df.collect()) == len(rows)
    assert {Path(row.path).name for row in files_df.collect()} == set(
        os.listdir(output_dir)
    )

    records_df = read_warc(spark, output_dir, split_bytes=100_000)
    assert Counter(
        row[:5] for row in index_pages(records_df).collect()
    ) == expected_index(rows)
    assert {row.payload.decode() for row in records_df.collect()} == {
        html or "" for *_, html in rows
    }


@pytest.mark.parametrize(
    "wrap", [bytes, lambda data: gzip.compress(data, compresslevel=0)]
)
def test_ignores_records_embedded_in_payloads(spark, tmp_path, wrap):
    embedded_record = wrap(record(b"quoted"))
    bad_length_header = b"WARC/1.0\r\nContent-Length: 300\r\n\r\n"
    blocks = [embedded_record * 20, b"", (embedded_record * 9)[:-4], bad_length_header]
    blocks += [b"WARC/1." * 99, wrap(record(embedded_record))]
    members = [wrap(record(block)) for block in blocks * 3]
    (tmp_path / "nested.warc").write_bytes(b"".join(members))
    actual = (
        read_warc(spark, str(tmp_path), split_bytes=151).orderBy("offset").collect()
    )
    assert [row.payload for row in actual] == blocks * 3
    assert [row.offset for row in actual] == [0, *accumulate(map(len, members[:-1]))]


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record(b"whole") + record(record(b"quoted") + b"rest")[:-6]
    )
    recovered_rows = read_warc(spark, str(tmp_path), strict=False).collect()
    assert [row.payload for row in recovered_rows] == [b"whole"]
    with pytest.raises(Exception, match="no whole record"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_inputs_and_uncommitted_files_yield_no_records(spark, tmp_path):
    output_dir = tmp_path / "archives"
    assert write_warc(table(spark, [], SCHEMA), str(output_dir)).collect() == []
    assert index_pages(read_warc(spark, str(output_dir))).collect() == []
    (output_dir / "empty.warc").touch()
    (output_dir / "_lost.warc").write_bytes(record(b"from a lost task"))
    assert read_warc(spark, str(output_dir)).collect() == []
