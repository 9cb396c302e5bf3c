"""Shared utilities for document operators: row keys and size-bounded Arrow batches.

A documents table has an integer ``doc_id`` and a string ``text``. Either may be null or
duplicated, so results are joined back to documents on a composite ``row`` key built from both.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    lit,
    lpad,
    make_valid_utf8,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.operators.lookups import broadcast_if_small

BATCH_BYTES = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_ROWS = 20_000
_ROW_OVERHEAD = 64
_SIGN_BIT = -(1 << 63)


def sanitized_text(docs: DataFrame) -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(docs["text"].cast("string"), lit("")))


def row_key(docs: DataFrame) -> Column:
    """Build a deterministic 17-byte key from the id and text that sorts by id, nulls last."""
    doc_id = docs["doc_id"].cast("long")
    key_parts = zeroifnull(doc_id).bitwiseXOR(_SIGN_BIT), xxhash64(
        docs["text"].cast("string")
    )
    hex_parts = (lpad(F.hex(part), 16, "0") for part in key_parts)
    return unhex(concat(when(doc_id.isNull(), "01").otherwise("00"), *hex_parts))


def extract_doc_id(key_col: str) -> Column:
    """Decode the ``doc_id`` from a row key column."""
    hex_key = F.hex(key_col)
    doc_id = conv(substring(hex_key, 3, 16), 16, -10).cast("long").bitwiseXOR(_SIGN_BIT)
    return when(hex_key.startswith("00"), doc_id)


def keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each document's ``row`` key, its full sanitized ``text`` and any extra columns."""
    return docs.select(
        row_key(docs).alias("row"), sanitized_text(docs).alias("text"), *extra_cols
    )


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the documents whose row key is in ``keys``."""
    keys = broadcast_if_small(keys.toDF("row"))
    return docs.join(keys, row_key(docs) == keys["row"], how)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session sets its own limit.

    Spark's default suits short rows. With documents, both the JVM and the Python workers would use
    far more off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * BATCH_BYTES)


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so ``column`` holds about ``limit`` bytes or list items."""
    for batch in filter(len, batches):
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        slice_ids = np.cumsum(length_fn(values).to_numpy() + _ROW_OVERHEAD) // limit
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], dict | Iterable[dict]],
    schema: str,
    cut: Callable[
        [Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]
    ] = bounded_batches,
) -> DataFrame:
    """Split the input Arrow batches with ``cut`` and apply ``batch_fn`` to each resulting batch.

    ``batch_fn`` returns a dict of columns matching ``schema``, or yields several such dicts if its
    output can be larger than the input batch.
    """
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in cut(batches):
            result = batch_fn(batch)
            for columns in [result] if isinstance(result, dict) else result:
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def iter_chunks(*columns: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield aligned chunks of equal-length arrays, at most ``_CHUNK_ROWS`` rows at a time."""
    for start in range(0, len(columns[0]), _CHUNK_ROWS):
        yield tuple(column[start : start + _CHUNK_ROWS] for column in columns)


class BroadcastModel:
    """A size-bounded model, broadcast with its code and deserialized once per Python worker."""

    def __init__(self, spark: SparkSession, model: object) -> None:
        self._sent = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(model)})

    @property
    def value(self):
        """This worker's copy of the model, deserialized on first access."""
        payload = self._sent.value
        if "model" not in payload:
            payload["model"] = cloudpickle.loads(payload["packed"])
            del payload["packed"]
        return payload["model"]


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * num_cols, matrix.ravel())
