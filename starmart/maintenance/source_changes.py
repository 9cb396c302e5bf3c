"""Change data capture (CDC): apply source inserts, updates and deletes to the whole star schema.

Aggregates are not reversible: when a state change or an incident is deleted, the facts must be
recomputed from the remaining rows. The warehouse therefore keeps a replica of the source tables.
Each row is versioned by the batch that last wrote it, and deletes are kept as tombstones, so a late
batch never overwrites a newer one. The fact rows a batch can affect are rebuilt from the replica.

The history is by far the largest table and a batch can change any part of it, so it is append-only.
Its inserts and deletes are reconciled on read, only for the services being rebuilt.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct

from starmart.operators.lookups import lookup
from starmart.operators.ranking import top_n_per_group
from starmart.operators.stacking import union_all
from starmart.plans.dimensions import (
    DEFAULT_STYLE,
    DIMENSION_INPUTS,
    DimensionStyle,
    build_dimension,
)
from starmart.plans.incidents import cap_incidents_per_service_day
from starmart.plans.lifecycle import nullify_outliers
from starmart.plans.services import (
    filter_source_by_service_ids,
    make_service_filter,
    with_package_count,
)
from starmart.plans.star import DIM_DATE, FACT_INCIDENTS, FACT_SERVICES, FACTS, Table
from starmart.rules import DEFAULT_RULES, LoadRules
from starmart.session import run_concurrently
from starmart.sources.operational import (
    SCHEMAS,
    Source,
    SourceError,
    SourceLike,
    get_declared_types,
    open_source,
)
from starmart.sources.scratch import checkpoint, materialize_to_parquet
from starmart.warehouse.audit import IntegrityError, require_sound_keys
from starmart.warehouse.fact_loads import with_incident_keys, build_services_with_keys
from starmart.warehouse.refresh import refresh
from starmart.warehouse.tables import Warehouse

Tables = Mapping[str, DataFrame]

_FEED_NAME = "replica"
_HISTORY_TABLE = "estado_servicio"

# For each fact, its service-level source tables and their service id columns.
_SERVICE_ID_COLUMNS = {
    FACT_SERVICES: {
        "servicio": "id",
        "estado_servicio": "servicio_id",
        "documento": "servicio_id",
    },
    FACT_INCIDENTS: {"servicio": "id", "novedad": "servicio_id"},
}
# For each fact, its lookup tables and the (table, foreign key) that references each one.
_LOOKUPS = {
    FACT_SERVICES: {
        "usuario": ("servicio", "usuario_id"),
        "mensajero": ("servicio", "mensajero_id"),
        "estado": ("estado_servicio", "estado_id"),
    },
    FACT_INCIDENTS: {
        "usuario": ("servicio", "usuario_id"),
        "mensajero": ("novedad", "mensajero_id"),
        "tipo_novedad": ("novedad", "tipo_novedad_id"),
    },
}


class Replica(Source):
    """The current state of the source tables after all applied batches."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark)
        self._warehouse = warehouse

    def as_stored(self, name: str) -> DataFrame:
        if name == _HISTORY_TABLE:
            return self.history(lambda df, _: df)
        return self._warehouse.read(f"{_FEED_NAME}_{name}").filter(col("present"))

    def history(
        self, service_filter: Callable[[DataFrame, str], DataFrame]
    ) -> DataFrame:
        """Return history rows that pass ``service_filter`` and were not deleted by a later batch."""
        versions = self._warehouse.read(f"{_FEED_NAME}_{_HISTORY_TABLE}")
        is_present = col("present")
        inserts = service_filter(versions.filter(is_present), "servicio_id")
        tombstones = versions[~is_present]
        if tombstones.isEmpty():
            return inserts
        match_conditions = [
            col(f"row.{c}").eqNullSafe(col(f"gone.{c}"))
            for c in get_declared_types(_HISTORY_TABLE)
        ]
        is_later_batch = col("gone.batch") > col("row.batch")
        tombstones = service_filter(tombstones, "servicio_id")
        return inserts.alias("row").join(
            tombstones.alias("gone"), [*match_conditions, is_later_batch], "left_anti"
        )


def initialize_replica(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    **refresh_options,
) -> Warehouse:
    """Copy the source into the warehouse and run ``refresh`` on the copy with ``refresh_options``.

    Rerun this after a full refresh or another feed has loaded a fact. Batch numbering continues
    unless the warehouse has been reset.
    """
    source, warehouse = open_source(spark, source), Warehouse(spark, target)
    source.verify()
    if not warehouse.last_key(DIM_DATE):
        warehouse.forget_batches(_FEED_NAME)

    def copy_table(name: str) -> None:
        df = _with_change_metadata(
            source.table(name), warehouse.last_batch(_FEED_NAME), present=True
        )
        if name == _HISTORY_TABLE:
            df = df.sortWithinPartitions("servicio_id")
        else:
            warehouse.create(f"{_FEED_NAME}_{name}", df.schema, bucket_by=df.columns[0])
        warehouse.replace(f"{_FEED_NAME}_{name}", df)

    run_concurrently(spark, copy_table, list(SCHEMAS))
    for fact in FACTS:
        warehouse.stop_following(fact)
    warehouse.commit()

    result = refresh(
        spark, Replica(warehouse), warehouse.root, force_reload=True, **refresh_options
    )
    for fact in FACTS:
        result.warehouse.start_following(fact, _FEED_NAME, {})
    result.warehouse.commit()
    return result.warehouse


def apply_changes(
    spark: SparkSession,
    target: str,
    batch: int,
    *,
    changed: Tables | None = None,
    deleted: Tables | None = None,
    load_date: date | None = None,
    rules: LoadRules = DEFAULT_RULES,
    style: DimensionStyle = DEFAULT_STYLE,
) -> Warehouse:
    """Apply one CDC batch so that all eight tables match a full refresh of the updated source.

    Existing rows keep their surrogate keys, and unchanged rows also keep their load date.

    Args:
        target: A warehouse loaded by ``initialize_replica``.
        batch: The batch number. Batches may arrive out of order, and are skipped only if already
            applied. If a row has several changes, the highest batch number takes precedence.
        changed: Inserted and updated rows, by source table.
        deleted: Deleted rows with all their columns, by source table. A row also in ``changed`` is
            kept. The history has no primary key, so a delete removes all identical rows, and an
            update must be sent as a delete plus an insert.

    Raises:
        SourceError: The batch references an unknown table or is missing a column.
        IntegrityError: The batch or the resulting tables violate key constraints. Nothing is
            committed in either case.
    """
    warehouse = Warehouse(spark, target, load_date)
    if not all(warehouse.is_followed(fact, _FEED_NAME) for fact in FACTS):
        raise ValueError(f"{target} has no current replica: run start_replica")
    if not warehouse.claim_batch(_FEED_NAME, batch):
        return warehouse

    changes = _build_row_versions(
        Replica(warehouse), batch, changed or {}, deleted or {}
    )
    merge_results = run_concurrently(
        spark, lambda name: _merge(warehouse, name, changes[name]), list(changes)
    )
    affected_rows = dict(zip(changes, merge_results))
    replica = Replica(warehouse)

    def update_dimension(dimension: Table) -> None:
        rebuilt = build_dimension(replica, dimension, rules, style)
        _merge_changed_rows(warehouse, dimension, warehouse.rows(dimension), rebuilt)

    def update_fact(fact: Table) -> None:
        if service_id_dfs := _find_affected_services(replica, fact, affected_rows):
            ids = checkpoint(
                union_all(df.toDF("id_servicio") for df in service_id_dfs)
                .dropna()
                .distinct()
            )
            rebuild = _rebuild_services if fact is FACT_SERVICES else _rebuild_incidents
            rebuild(warehouse, ids, affected_rows, rules)

    dimensions = [
        dimension
        for dimension, inputs in DIMENSION_INPUTS.items()
        if affected_rows.keys() & set(inputs)
    ]
    run_concurrently(spark, update_dimension, dimensions)
    run_concurrently(spark, update_fact, FACTS)
    require_sound_keys(warehouse)
    warehouse.commit()
    return warehouse


def _with_change_metadata(df: DataFrame, batch: int, present: bool) -> DataFrame:
    return df.withColumns({"batch": lit(batch).cast("bigint"), "present": lit(present)})


def _build_row_versions(
    replica: Source, batch: int, changed: Tables, deleted: Tables
) -> Tables:
    """Return the batch's rows by table, validated against the schema and with change metadata."""
    if unknown_tables := {*changed, *deleted} - SCHEMAS.keys():
        raise SourceError(
            f"the source has no table {', '.join(sorted(unknown_tables))}"
        )
    changes_by_table: dict[str, list[DataFrame]] = {}
    for tables, present in ((changed, True), (deleted, False)):
        batch_source = replica.replacing(**tables)
        for name in tables:
            changes_by_table.setdefault(name, []).append(
                _with_change_metadata(batch_source.table(name), batch, present)
            )
    return {name: union_all(dfs) for name, dfs in changes_by_table.items()}


def _merge(warehouse: Warehouse, name: str, changes: DataFrame) -> DataFrame:
    """Merge changes into the replica and return them along with any prior rows for their keys."""
    replica_table = f"{_FEED_NAME}_{name}"
    key = changes.columns[0]
    if name == _HISTORY_TABLE:
        changes = materialize_to_parquet(changes.sortWithinPartitions(key))
        warehouse.append(replica_table, changes)
        return changes

    changes = materialize_to_parquet(changes.repartition(key).distinct())
    key_counts = changes.groupBy(key, "present").count()
    if not key_counts.filter(col(key).isNull() | (col("count") > 1)).isEmpty():
        raise IntegrityError(f"the batch has null or repeated keys in {name}")
    existing = materialize_to_parquet(
        warehouse.read_matching(replica_table, changes.select(key))
    )

    def get_latest_versions(df: DataFrame) -> DataFrame:
        value_columns = df.drop(key, "batch", "present").columns
        order_by = [desc(column) for column in ("batch", "present", *value_columns)]
        return top_n_per_group(df, [key], order_by, 1).drop("position")

    warehouse.accumulate(replica_table, changes, [key], get_latest_versions)
    return changes.unionByName(existing)


def _find_affected_services(
    replica: Source, fact: Table, affected_rows: Tables
) -> list[DataFrame]:
    """Return the ids of services whose rows in ``fact`` may change because of ``affected_rows``."""
    service_id_columns = _SERVICE_ID_COLUMNS[fact]
    changed_keys = {
        name: df.select(df.columns[0]) for name, df in affected_rows.items()
    }

    def find_referencing_rows(
        table: str, foreign_key: str, ids: DataFrame
    ) -> DataFrame:
        ids = materialize_to_parquet(ids.toDF(foreign_key).distinct())
        return lookup(
            replica.table(table), ids, foreign_key, spread_by="*", how="left_semi"
        )

    if "sede" in changed_keys:
        user_ids = find_referencing_rows(
            "usuario", "sede_id", changed_keys["sede"]
        ).select("id")
        changed_keys["usuario"] = (
            user_ids.union(changed_keys["usuario"])
            if "usuario" in changed_keys
            else user_ids
        )
    service_id_dfs = [
        affected_rows[name].select(column)
        for name, column in service_id_columns.items()
        if name in affected_rows
    ]
    for name, (table, foreign_key) in _LOOKUPS[fact].items():
        if name in changed_keys:
            service_id_dfs.append(
                find_referencing_rows(table, foreign_key, changed_keys[name]).select(
                    service_id_columns[table]
                )
            )
    if fact is FACT_INCIDENTS and "estado" in affected_rows:
        service_id_dfs.append(replica.table("novedad").select("servicio_id"))
    return service_id_dfs


def _rebuild_services(
    warehouse: Warehouse, ids: DataFrame, affected_rows: Tables, rules: LoadRules
) -> None:
    replica = Replica(warehouse)
    service_filter = make_service_filter(ids)
    existing = service_filter(warehouse.rows(FACT_SERVICES), "id_servicio")
    if affected_rows.keys() == {"documento"}:
        # Document changes only affect the package count.
        source = replica.replacing(
            documento=service_filter(replica.table("documento"), "servicio_id")
        )
        rebuilt = with_package_count(existing.drop("cantidad_paquetes"), source)
    else:
        # Skip child rows of services that have been deleted or have not arrived yet.
        services = materialize_to_parquet(
            service_filter(replica.table("servicio"), "id")
        )
        present_service_filter = make_service_filter(
            services.select(col("id").alias("id_servicio"))
        )
        source = replica.replacing(
            servicio=services,
            estado_servicio=replica.history(present_service_filter),
            documento=present_service_filter(replica.table("documento"), "servicio_id"),
        )
        rebuilt = nullify_outliers(build_services_with_keys(source, warehouse), rules)
    _merge_changed_rows(warehouse, FACT_SERVICES, existing, rebuilt)


def _rebuild_incidents(
    warehouse: Warehouse, ids: DataFrame, affected_rows: Tables, rules: LoadRules
) -> None:
    filtered_source = filter_source_by_service_ids(Replica(warehouse), ids, "novedad")
    reports = filtered_source.table("novedad")
    rebuilt = with_incident_keys(
        cap_incidents_per_service_day(reports, rules), filtered_source, warehouse
    )
    ids = reports.select("id").union(affected_rows.get("novedad", reports).select("id"))
    ids = checkpoint(ids.toDF(FACT_INCIDENTS.natural_id))
    _merge_changed_rows(
        warehouse,
        FACT_INCIDENTS,
        warehouse.read_matching(FACT_INCIDENTS.name, ids),
        rebuilt,
    )


def _merge_changed_rows(
    warehouse: Warehouse, table: Table, existing: DataFrame, rebuilt: DataFrame
) -> None:
    """Diff ``existing`` against ``rebuilt`` and write only the inserts, updates and deletes."""
    row_struct = struct(*table.attributes)
    before = existing.select(table.natural_id, row_struct.alias("before"))
    after = rebuilt.select(table.natural_id, row_struct.alias("now"))
    joined = before.join(after, table.natural_id, "full")
    diff = checkpoint(
        joined.filter(~col("before").eqNullSafe(col("now"))).drop("before")
    )
    if not diff.isEmpty():
        is_deleted = col("now").isNull()
        warehouse.upsert(
            table, diff.filter(~is_deleted).select("now.*"), diff.filter(is_deleted)
        )
