"""A Parquet table store with atomic multi-table commits.

Overwriting a Parquet folder is not atomic, and a job cannot overwrite its own input. Each write
therefore goes to a new folder, and a small JSON manifest under ``_commits`` lists the folders of
every table. A job that fails before committing leaves only orphan folders that readers never see.
"""

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.operators.lookups import fits_broadcast
from starmart.operators.ranges import compute_covering_ranges, in_ranges
from starmart.operators.stacking import create_literal_df
from starmart.sources.buckets import compute_bucket, get_range_precision
from starmart.sources.folder import Folder
from starmart.sources.scratch import checkpoint, new_scratch_path

_COMMITS_DIR = "_commits"
_BUCKET_COLUMN = "bucket"


def is_store(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` contains a store's commit log."""
    return Folder(spark, root).has(_COMMITS_DIR)


def _commit_file_name(version: int) -> str:
    return f"{version:010}.json"


def _find_latest_version(commits: Folder) -> int:
    """Return the latest commit version, or 0 if there are no commits.

    Versions are consecutive from 1, so an exponential search needs only a few existence checks.
    """
    upper_bound = 1
    while commits.has(_commit_file_name(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound), True, key=lambda n: not commits.has(_commit_file_name(n))
    )


class Store:
    """The last committed snapshot of the tables in a folder, plus this instance's pending changes.

    Changes become visible to other readers only after ``commit``. A store supports one writer at a
    time and rejects commits based on a stale snapshot. Files are never deleted: a retention job may
    remove data not listed in a table's ``folders``, but must keep all commits.

    Attributes:
        root: The root folder. Defaults to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "store")).rstrip("/")
        self._commits = Folder(spark, f"{self.root}/{_COMMITS_DIR}")
        if latest_version := _find_latest_version(self._commits):
            self._head = json.loads(
                self._commits.read_text(_commit_file_name(latest_version))
            )
        else:
            self._head = {
                "version": 0,
                "published": {"tables": {}, "notes": {}},
                "draft": None,
            }
        self._state = copy.deepcopy(self._head["published"])
        self._listed: dict[tuple[str, tuple[str, ...]], DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    @property
    def notes(self) -> dict:
        """Small JSON metadata values that are committed atomically with the tables."""
        return self._state["notes"]

    @property
    def draft_notes(self) -> dict | None:
        """The metadata of the saved, uncommitted draft, or None if there is no draft."""
        return self._head["draft"] and self._head["draft"]["notes"]

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's data folders."""
        return [f"{self.root}/{name}/{path}" for path in self._table(name)["paths"]]

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a table. Later changes to the table do not affect the result."""
        cache_key = name, tuple(self._table(name)["paths"])
        if cache_key not in self._listed:
            self._listed[cache_key] = self._scan(*cache_key)
        return self._listed[cache_key]

    def read_near(self, name: str, keys: DataFrame) -> DataFrame:
        """Read a table filtered to the ranges that cover ``keys``, to enable data skipping.

        Ranges are computed on the first column of ``keys``, which must be an id or a date. Tables
        that are empty or small enough to broadcast are returned unfiltered.
        """
        df = self.read(name)
        range_column = keys.columns[0]
        if not self.folders(name) or fits_broadcast(df):
            return df
        return df.filter(
            in_ranges(range_column, compute_covering_ranges(keys, range_column))
        )

    def read_matching(self, name: str, keys: DataFrame) -> DataFrame:
        """Semi-join the result of ``read_near`` with ``keys`` on all columns of ``keys``."""
        return self.read_near(name, keys).join(keys, keys.columns, "left_semi")

    def create(
        self, name: str, schema: StructType, bucket_by: str | None = None
    ) -> None:
        """Create an empty table if it does not exist.

        If ``bucket_by`` names an id or date column, the table is partitioned by id range or month.
        """
        bucket_spec = bucket_by and [bucket_by, get_range_precision(self.spark)]
        table = {
            "schema": schema.jsonValue(),
            "buckets": bucket_spec,
            "paths": [],
            "appends": 0,
        }
        self._state["tables"].setdefault(name, table)

    def clear(self, name: str) -> None:
        """Truncate a table, keeping its definition."""
        self._table(name).update(paths=[], appends=0)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``."""
        self.create(name, df.schema)
        self._table(name).update(paths=self._write(name, df), appends=0)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, compacting it to limit the number of folders.

        In a bucketed table the affected buckets are rewritten, which evaluates ``df`` twice.
        Otherwise every second append is compacted with the previous one, every fourth with the
        previous three, and so on, which leaves at most twenty folders after a million appends.
        """
        self.create(name, df.schema)
        table = self._table(name)
        df = self._fitted(name, df)
        if table["buckets"]:
            self.rewrite(name, df, df.unionByName)
        else:
            append_count = table["appends"] + 1
            num_to_compact = (append_count & -append_count).bit_length() - 1
            self._change(name, table["paths"][::-1][:num_to_compact], df.unionByName)
            table["appends"] = append_count

    def rewrite(
        self, name: str, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the buckets that ``keys`` map to, or the whole table if it is not bucketed.

        ``transform`` receives every row in those buckets, matching or not, and returns the
        replacement rows, which must map to the same buckets.
        """
        table = self._table(name)
        affected_paths = table["paths"]
        if affected_paths and table["buckets"]:
            buckets_df = keys.select(compute_bucket(keys, *table["buckets"])).distinct()
            bucket_dirs = {
                f"{_BUCKET_COLUMN}={bucket}" for (bucket,) in buckets_df.collect()
            }
            affected_paths = [
                path for path in affected_paths if path.partition("/")[2] in bucket_dirs
            ]
        self._change(name, affected_paths, transform)

    def swap(self, name: str, keys: DataFrame, df: DataFrame) -> None:
        """Delete the existing rows that match ``keys`` and insert the rows of ``df``."""
        df = checkpoint(df)

        def delete_and_insert(existing_df: DataFrame) -> DataFrame:
            unmatched_df = existing_df.join(keys, keys.columns, "left_anti")
            return unmatched_df.unionByName(df).orderBy(*keys.columns)

        self.create(name, df.schema, bucket_by=keys.columns[0])
        self.rewrite(
            name, keys.unionByName(df.select(*keys.columns)), delete_and_insert
        )

    def accumulate(
        self,
        name: str,
        partial_df: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge partial aggregates into a table.

        ``combine`` aggregates the union of existing and new rows. As long as it groups by ``keys``,
        a single range shuffle serves the aggregation and keeps the files sorted by key.
        """
        partial_df = checkpoint(partial_df)

        def merge_aggregates(existing_df: DataFrame) -> DataFrame:
            union_df = existing_df.unionByName(partial_df).repartitionByRange(*keys)
            return combine(union_df).sortWithinPartitions(*keys)

        self.create(name, partial_df.schema, bucket_by=keys[0])
        self.rewrite(name, partial_df.select(*keys), merge_aggregates)

    def last_batch(self, feed: str) -> int:
        """Return the highest batch id claimed by a feed, or -1 if there is none."""
        return max(
            (last for _, last in self.notes.get(f"batches.{feed}", [])), default=-1
        )

    def claim_batch(self, feed: str, batch_id: int) -> bool:
        """Claim a batch id for a feed, in any order. Return False if it was already claimed."""
        claimed_ranges = self.notes.get(f"batches.{feed}", [])
        if any(first <= batch_id <= last for first, last in claimed_ranges):
            return False
        merged_ranges = []
        for first, last in sorted([*claimed_ranges, [batch_id, batch_id]]):
            if merged_ranges and merged_ranges[-1][1] + 1 == first:
                first = merged_ranges.pop()[0]
            merged_ranges.append([first, last])
        self.notes[f"batches.{feed}"] = merged_ranges
        return True

    def forget_batches(self, feed: str) -> None:
        """Reset a feed's claimed batch ids so that its numbering can restart."""
        self.notes.pop(f"batches.{feed}", None)

    def commit(self) -> None:
        """Atomically publish all pending changes. This is a no-op if there are none."""
        if self._state != self._head["published"]:
            self._record(published=self._state, draft=None)

    def save_draft(self) -> None:
        """Save the pending changes for ``resume_draft`` without publishing them."""
        self._record(published=self._head["published"], draft=self._state)

    def resume_draft(self) -> None:
        """Continue from the saved draft instead of the last commit."""
        self._state = copy.deepcopy(self._head["draft"])

    def _table(self, name: str) -> dict:
        if name not in self:
            raise KeyError(f"{self.root} has no table {name}")
        return self._state["tables"][name]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name)["schema"])

    def _scan(self, name: str, paths: Sequence[str]) -> DataFrame:
        schema = self._schema(name)
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{name}/{p}" for p in paths)
        )

    def _fitted(self, name: str, df: DataFrame) -> DataFrame:
        schema = self._schema(name)
        if sorted(df.dtypes) != sorted(
            (f.name, f.dataType.simpleString()) for f in schema
        ):
            raise ValueError(f"{name} holds {schema.simpleString()}, not {df.dtypes}")
        return df.select(*schema.names)

    def _change(
        self,
        name: str,
        paths: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        table = self._table(name)
        replaced_paths = set(paths)
        new_paths = self._write(name, transform(self._scan(name, paths)))
        table["paths"] = [
            path for path in table["paths"] if path not in replaced_paths
        ] + new_paths

    def _write(self, name: str, df: DataFrame) -> list[str]:
        df = self._fitted(name, df)
        load_dir = f"load-{uuid.uuid4().hex}"
        path = f"{self.root}/{name}/{load_dir}"
        bucket_spec = self._table(name)["buckets"]
        if not bucket_spec:
            df.write.parquet(path)
            return [load_dir]
        df = df.withColumn(_BUCKET_COLUMN, compute_bucket(df, *bucket_spec))
        df.sortWithinPartitions(_BUCKET_COLUMN, bucket_spec[0]).write.partitionBy(
            _BUCKET_COLUMN
        ).parquet(path)
        return [
            f"{load_dir}/{bucket}"
            for bucket in Folder(self.spark, path).names(f"{_BUCKET_COLUMN}=*")
        ]

    def _record(self, published: dict, draft: dict | None) -> None:
        version = self._head["version"] + 1
        commit_json = json.dumps(
            {"version": version, "published": published, "draft": draft}
        )
        self._commits.create_text(_commit_file_name(version), commit_json)
        self._head = json.loads(commit_json)
