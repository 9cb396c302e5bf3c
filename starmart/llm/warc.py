"""Write pages as WARC archives and read archives in parallel splits.

A task that starts in the middle of an archive cannot distinguish a real record from one embedded
in a payload, so the reader verifies the chain of record boundaries:

1. Each task emits the candidate records in its split, each with the offset of its successor and,
   by pointer jumping, the offset at which its chain exits the split.
2. Pointer jumping over those exits, using joins that double the distance on each iteration, finds
   the one entry point per split that is reachable from the start of the file.
3. Each task follows the chain through its split from there. No other candidate is read.

Tasks access files through Arrow, which supports local and shared disks, HDFS, S3 and GCS.
"""

import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from contextlib import closing
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import MapType, StringType, StructType

from starmart.llm.documents import BATCH_BYTES, bounded_batches, map_batches
from starmart.llm.warc_records import (
    RECORD_END,
    Split,
    format_record,
    resolve_filesystem,
    parse_record,
)
from starmart.operators.lookups import lookup
from starmart.sources.folder import Folder
from starmart.sources.scratch import materialize_to_parquet

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

_CANDIDATES_SCHEMA = "path string, size long, offset long, successor long, exit long"
_RECORD_SCHEMA = (
    StructType()
    .add("path", "string")
    .add("offset", "long")
    .add("headers", MapType(StringType(), StringType()))
    .add("payload", "binary")
    .add("payload_digest", "string")
)
_HEADER_BYTES = 500


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    compress: bool = True,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per ``page_id``, ``url`` and ``html`` row. Return one row per archive.

    Identical HTML is deduplicated: the page with the largest id is written as a response with the
    HTML payload, and the others as revisits that refer to it. The id is stored in the ``Page-ID``
    header. Archives are staged with an underscore prefix, which hides them from readers, and are
    renamed only after all tasks succeed. Files left by lost tasks stay hidden permanently.

    Each input row produces one record, so duplicates of the largest id produce multiple responses.
    Null HTML is treated as empty, a null URL becomes ``about:blank``, and a null id sorts lowest.
    Invalid URL characters are percent-encoded. Other columns are ignored. Empty input produces an
    empty folder.

    Args:
        folder: Output folder shared by all executors. Existing archives are preserved.
        captured_at: Capture timestamp to record. Defaults to the current time.
        file_bytes: Size threshold at which a task rolls over to a new archive.
    """
    folder = Folder(pages.sparkSession, folder).create()
    payload = coalesce(pages["html"].cast("string"), lit("")).cast("binary")
    url = make_valid_utf8(coalesce(pages["url"].cast("string"), lit("about:blank")))
    rows = pages.select(
        struct(pages["page_id"].cast("long").alias("id"), url.alias("url")).alias(
            "page"
        ),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    groups = rows.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*").alias("n")
    )
    originals = materialize_to_parquet(groups.where(col("n") > 1).drop("n"))

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_archives,
        folder,
        file_bytes,
        partial(_format_page_record, date, compress),
    )
    schema = "path string, records long"
    staged = materialize_to_parquet(
        lookup(rows, originals, "content", spread_by="page").mapInArrow(
            write_partition, schema
        )
    )
    return materialize_to_parquet(
        map_batches(staged, _commit_archives, schema, cut=iter)
    )


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read all WARC records from a file, folder or glob pattern.

    Each record has its archive's ``path``, its ``offset``, its ``headers`` keyed by lowercase name,
    its ``payload`` without HTTP headers, and the payload's base32 SHA-1 as ``payload_digest``.
    Archives may be uncompressed or compressed per record. An empty archive yields no records.

    Args:
        split_bytes: Number of archive bytes a task buffers at once. Does not affect the result.
        strict: Fail if the record chain breaks before the end of an archive. If False, return the
            records before the break.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", col("length").alias("size"))
    )
    files = materialize_to_parquet(files.where(col("size") > 0))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    split_starts = explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    splits = files.withColumn("offset", split_starts).repartition(
        num_partitions, "path", "offset"
    )
    candidates = materialize_to_parquet(
        map_batches(
            splits,
            partial(_find_candidate_offsets, split_bytes),
            _CANDIDATES_SCHEMA,
            _iter_single_rows,
        )
    )
    entry_points = _resolve_split_offsets(files, candidates).repartition(
        num_partitions, "path", "offset"
    )
    return entry_points.mapInArrow(
        partial(_read_splits, split_bytes, strict), _RECORD_SCHEMA
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Index the responses and revisits from ``read_warc`` with their full payload size and digest.

    A revisit inherits ``payload_bytes`` and ``payload_digest`` from its response, and ``refers_to``
    holds that response's page id. All three are null if the response is missing from ``records``.
    """
    headers = records["headers"]
    metadata = records.select(
        headers["page-id"].try_cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        "path",
        "offset",
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response_id"
        ),
    )
    metadata = materialize_to_parquet(
        metadata.where(col("record_type").isin("response", "revisit"))
    )
    is_revisit = col("record_type") == "revisit"
    payload_info = struct("page_id", "payload_bytes", "payload_digest")
    by_response_id = metadata.where(~is_revisit).groupBy("response_id")
    responses = by_response_id.agg(F.max(payload_info).alias("response"))
    resolved_info = when(is_revisit, col("response")).otherwise(payload_info)
    return lookup(metadata, responses, "response_id", spread_by="offset").select(
        "page_id",
        resolved_info["payload_bytes"].alias("payload_bytes"),
        resolved_info["payload_digest"].alias("payload_digest"),
        "record_type",
        when(is_revisit, col("response.page_id")).alias("refers_to"),
        "url",
        "path",
        "offset",
    )


def _resolve_split_offsets(files: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the first ``offset`` in each split that is reachable from the start of its file."""
    join_keys = ["path", "offset"]
    reachable = files.select("path", "size", lit(0).cast("long").alias("offset"))
    non_terminal = candidates.where(col("exit") < col("size"))
    targets = non_terminal.select("path", col("exit").alias("offset")).union(
        reachable.select(*join_keys)
    )
    jumps = materialize_to_parquet(
        non_terminal.join(targets.distinct(), join_keys, "left_semi").select(
            *join_keys, "exit"
        )
    )
    while not jumps.isEmpty():
        reachable = materialize_to_parquet(
            reachable.union(
                reachable.join(jumps, join_keys).select("path", "size", "exit")
            )
        )
        doubled_jumps = jumps.join(
            jumps.toDF("path", "exit", "further"), ["path", "exit"]
        )
        jumps = materialize_to_parquet(
            doubled_jumps.select(*join_keys, col("further").alias("exit"))
        )
    return reachable


def _iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _find_candidate_offsets(split_bytes: int, batch: pa.RecordBatch) -> dict:
    (row,) = batch.to_pylist()
    with closing(Split(row["path"], row["offset"], split_bytes)) as split:
        offsets, successors = (
            np.array(list(split.candidates()), np.int64).reshape(-1, 2).T
        )
    next_idx = offsets.searchsorted(successors).clip(max=len(offsets) - 1)
    tail_idx = np.where(
        offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
    )
    while not np.array_equal(tail_idx, jumped_idx := tail_idx[tail_idx]):
        tail_idx = jumped_idx
    return {
        "path": [row["path"]] * len(offsets),
        "size": [row["size"]] * len(offsets),
        "offset": offsets,
        "successor": successors,
        "exit": successors[tail_idx],
    }


def _read_splits(
    split_bytes: int, strict: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_RECORD_SCHEMA)
    buffer = []
    buffered_bytes = 0
    for entry_point in (row for batch in batches for row in batch.to_pylist()):
        for record in _iter_split_records(
            entry_point["path"], entry_point["offset"], split_bytes, strict
        ):
            buffer.append(record)
            if (
                buffered_bytes := buffered_bytes
                + len(record["payload"])
                + _HEADER_BYTES
            ) >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _iter_split_records(
    path: str, offset: int, split_bytes: int, strict: bool
) -> Iterator[dict]:
    """Yield records from a verified record boundary to the end of its split."""
    with closing(Split(path, offset, split_bytes - offset % split_bytes)) as split:
        while offset < split.end and (result := split.record(offset)):
            headers, payload = parse_record(result[0])
            if headers.get("content-type", "").startswith("application/http"):
                payload = payload.partition(RECORD_END)[2]
            yield dict(
                zip(
                    _RECORD_SCHEMA.names,
                    (path, offset, headers, payload, _digest(payload)),
                )
            )
            offset = result[1]
    if strict and offset < split.end:
        raise ValueError(f"{path} has no whole record at offset {offset}")


def _digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _format_page_record(date: str, compress: bool, row: dict) -> bytes:
    def make_record_id(page: dict) -> str:
        name = f"{page['id']} {row['content']} {date} {page['url']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    page = row["page"]
    original = row["original"] or row["page"]
    is_revisit = original["id"] != page["id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{_digest(row['payload'])}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original) if is_revisit else None,
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        headers, _HTTP_HEADER + (b"" if is_revisit else row["payload"]), compress
    )


def _staging_path(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}/_{name}"


def _write_archives(
    folder: str, file_bytes: int, serialize: partial, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in bounded_batches(batches, "payload")
        for row in batch.to_pylist()
    )
    records = map(serialize, rows)
    for record in records:
        uri = f"{folder}/{uuid.uuid4().hex}.warc{'' if record.startswith(b'WARC') else '.gz'}"
        filesystem, path = resolve_filesystem(_staging_path(uri))
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as archive:
            size, count = archive.write(record), 1
            while size < file_bytes and (record := next(records, None)):
                size, count = size + archive.write(record), count + 1
        yield pa.record_batch({"path": [uri], "records": [count]})


def _commit_archives(archives: pa.RecordBatch) -> dict:
    """Move staged archives to their final paths, skipping any moved by an earlier task attempt."""
    for uri in archives["path"].to_pylist():
        filesystem, path = resolve_filesystem(uri)
        if filesystem.get_file_info(path).type == fs.FileType.NotFound:
            filesystem.move(_staging_path(path), path)
    return archives.to_pydict()
