"""Star schema storage: typed tables, surrogate key sequences and dimension lookups."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.types import StructType

from starmart.operators.cleaning import enforce_schema
from starmart.operators.lookups import lookup
from starmart.operators.ordered import Order, assign_sequence_numbers
from starmart.plans.star import DIMENSIONS, FACTS, TABLES, Table, get_fact_id_column
from starmart.rules import UNKNOWN_ID
from starmart.sources.scratch import checkpoint
from starmart.sources.store import Store

_BROADCAST_THRESHOLD_ROWS = 100_000

# Merge precedence of existing rows, delete markers and incoming rows. The highest wins.
_STORED, _DELETED, _OFFERED = range(3)


class Warehouse(Store):
    """A store that holds the eight tables of the star schema.

    Each table has a surrogate key sequence, committed along with its rows. It restarts at 1 when
    the table is overwritten and otherwise only increases, so a deleted row's key is never reused.

    Attributes:
        load_date: The ``saved`` date of every row written through this object; today by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        load_date: date | None = None,
    ) -> None:
        super().__init__(spark, root)
        self.load_date = load_date or date.today()

    def create_tables(self) -> None:
        """Create any missing tables, leaving existing tables unchanged."""
        for table in TABLES:
            if table.name not in self:
                ddl = ", ".join(
                    f"{name} {data_type}" for name, data_type in table.columns.items()
                )
                bucket_by = table.natural_id if table.grows else None
                self.create(table.name, StructType.fromDDL(ddl), bucket_by)

    def truncate(self, table: Table) -> None:
        """Delete all rows from a table and reset its key sequence."""
        self.clear(table.name)
        self.notes[f"last_key.{table.name}"] = 0
        self.stop_following(table)

    def last_key(self, table: Table) -> int:
        """Return the highest assigned key (an upper bound on the row count), or 0 if none."""
        return self.notes.get(f"last_key.{table.name}", 0)

    def require_loaded(self, dimensions: Sequence[Table]) -> None:
        """Raise ``ValueError`` if a dimension is not loaded, as fact rows would lack its keys."""
        if missing := [
            dimension.name for dimension in dimensions if not self.last_key(dimension)
        ]:
            raise ValueError(f"{self.root} has not loaded {', '.join(missing)}")

    def is_followed(self, fact: Table, feed: str) -> bool:
        """Return whether a feed's state is in sync with a fact, with no intervening load."""
        return self.notes.get(f"followed.{fact.name}") == feed

    def start_following(
        self, fact: Table, feed: str, state_tables: Mapping[str, DataFrame]
    ) -> None:
        """Initialize a feed's state tables from the given data, or clear them for an empty fact."""
        for name, df in state_tables.items():
            self.create(name, df.schema)
            self.clear(name)
            if self.last_key(fact):
                self.replace(name, df)
        self.notes[f"followed.{fact.name}"] = feed

    def stop_following(self, fact: Table) -> None:
        """Mark any feed state for a fact table as stale."""
        self.notes.pop(f"followed.{fact.name}", None)

    def rows(self, table: Table) -> DataFrame:
        """Return all stored rows of a table."""
        return self.read(table.name)

    def create_views(self) -> None:
        """Register each of the eight tables as a temporary view of the same name."""
        for table in TABLES:
            self.rows(table).createOrReplaceTempView(table.name)

    def members(self, dimension: Table, *attributes: str) -> DataFrame:
        """Return a lookup table of a dimension's key and attributes (by default, its natural id).

        Fixed-size dimensions are broadcast if their highest key is within the broadcast threshold.
        """
        members_df = self.rows(dimension).select(
            *attributes or [dimension.natural_id], dimension.key
        )
        should_broadcast = (
            not dimension.grows
            and self.last_key(dimension) <= _BROADCAST_THRESHOLD_ROWS
        )
        return broadcast(members_df) if should_broadcast else members_df

    def key_of(self, dimension: Table, natural_id: int = UNKNOWN_ID) -> Column:
        """Return a scalar subquery for a member's key, falling back to the unknown member."""
        natural_id_col = col(dimension.natural_id)
        candidates_df = self.rows(dimension).filter(
            natural_id_col.isin(natural_id, UNKNOWN_ID)
        )
        return (
            candidates_df.orderBy(natural_id_col.desc())
            .limit(1)
            .select(dimension.key)
            .scalar()
        )

    def with_key(
        self, df: DataFrame, dimension: Table, usage: DataFrame | None = None
    ) -> DataFrame:
        """Add a dimension's key by natural id. Null and orphan ids map to the unknown member."""
        keyed_df = _join_dimension(
            df, dimension, self.members(dimension), dimension.natural_id, usage
        )
        return keyed_df.withColumn(
            dimension.key, coalesce(dimension.key, self.key_of(dimension))
        )

    def with_attributes(
        self, df: DataFrame, attributes_by_dimension: Mapping[Table, Sequence[str]]
    ) -> DataFrame:
        """Join the requested dimension attributes to fact rows by surrogate key."""
        joined_df = df
        for dimension, attributes in attributes_by_dimension.items():
            joined_df = _join_dimension(
                joined_df,
                dimension,
                self.members(dimension, *attributes),
                dimension.key,
                df,
            )
        return joined_df

    def with_natural_ids(self, df: DataFrame, dimensions: Sequence[Table]) -> DataFrame:
        """Replace the given dimensions' keys with natural ids, preserving column order."""
        natural_ids = {dimension.key: dimension.natural_id for dimension in dimensions}
        resolved_df = self.with_attributes(
            df, {dim: [dim.natural_id] for dim in dimensions}
        )
        return resolved_df.select(*(natural_ids.get(name, name) for name in df.columns))

    def with_new_keys(self, table: Table, df: DataFrame, order: Order) -> DataFrame:
        """Assign surrogate keys from the table's sequence using ``assign_sequence_numbers``."""
        keyed_df, last_key = assign_sequence_numbers(
            df, order, table.key, after=self.last_key(table)
        )
        self.notes[f"last_key.{table.name}"] = last_key
        return keyed_df

    def add_keyed(self, table: Table, keyed_df: DataFrame) -> None:
        """Append rows that already have surrogate keys from ``with_new_keys``."""
        self.append(table.name, self._stamped(table, keyed_df))
        self.stop_following(table)

    def insert(self, table: Table, df: DataFrame) -> None:
        """Append rows with new keys. ``df`` must have the table's attributes, in any order."""
        df = enforce_schema(df, table.attributes)
        self.add_keyed(table, self.with_new_keys(table, df, [table.natural_id]))

    def upsert(
        self, table: Table, df: DataFrame, delete: DataFrame | None = None
    ) -> None:
        """Upsert by natural id. Existing rows keep their surrogate keys; inserts get new ones.

        Args:
            df: The table's attributes, at most one row per natural id.
            delete: Natural ids to delete, unless they also appear in ``df``.
        """
        natural_id = table.natural_id
        key = col(table.key)
        precedence = col("precedence")
        changes_df = enforce_schema(df, table.attributes).withColumns(
            {"saved": lit(self.load_date), "precedence": lit(_OFFERED)}
        )
        if delete is not None:
            deletions_df = delete.select(natural_id, lit(_DELETED).alias("precedence"))
            changes_df = changes_df.unionByName(deletions_df, allowMissingColumns=True)
        changes_df = checkpoint(changes_df)

        def merge_changes(existing_df: DataFrame) -> DataFrame:
            versions_df = existing_df.withColumn("precedence", lit(_STORED))
            versions_df = versions_df.unionByName(changes_df, allowMissingColumns=True)
            id_window = Window.partitionBy(natural_id)
            is_current = (precedence == F.max(precedence).over(id_window)) & (
                precedence != _DELETED
            )
            flagged_df = versions_df.repartitionByRange(natural_id).withColumns(
                {table.key: F.max(key).over(id_window), "wins": is_current}
            )
            merged_df = checkpoint(flagged_df.filter("wins").select(*table.columns))
            inserted_df = self.with_new_keys(
                table, merged_df.filter(key.isNull()), order=[]
            )
            keyed_df = merged_df.filter(key.isNotNull()).unionByName(inserted_df)
            return enforce_schema(keyed_df, table.columns, table.required)

        self.rewrite(table.name, changes_df.select(natural_id), merge_changes)

    def _stamped(self, table: Table, keyed_df: DataFrame) -> DataFrame:
        with_load_date_df = keyed_df.withColumn("saved", lit(self.load_date))
        return enforce_schema(with_load_date_df, table.columns, table.required)


def _join_dimension(
    df: DataFrame,
    dimension: Table,
    members_df: DataFrame,
    join_key: str,
    usage: DataFrame | None,
) -> DataFrame:
    if dimension.grows:
        return lookup(
            df, members_df, join_key, get_fact_id_column(df.columns), usage=usage
        )
    return df.join(members_df, join_key, "left")


def create_warehouse(spark: SparkSession, target: str) -> Warehouse:
    """Create any tables missing from the warehouse at ``target`` as empty, typed tables."""
    warehouse = Warehouse(spark, target)
    warehouse.create_tables()
    warehouse.commit()
    return warehouse


def reset_warehouse(spark: SparkSession, target: str) -> Warehouse:
    """Truncate all tables, facts before dimensions, preserving their schemas."""
    warehouse = Warehouse(spark, target)
    for table in (*FACTS, *DIMENSIONS):
        warehouse.truncate(table)
        warehouse.forget_batches(table.name)
    warehouse.commit()
    return warehouse
