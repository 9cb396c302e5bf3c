"""Streaming jobs for service state changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.text import clean_text
from starmart.plans.lifecycle import (
    validate_history,
    merge_milestones,
    aggregate_milestones,
    get_valid_changes,
)
from starmart.session import run_all
from starmart.sources.operational import SourceLike, open_source
from starmart.sources.scratch import checkpoint
from starmart.sources.store import Store
from starmart.streaming.runner import start_incremental_query

SERVICE_STATUS = "service_status"
CLEAN_HISTORY = "clean_history"
QUARANTINED_HISTORY = "quarantine_estado_servicio"


def track_service_status(
    changes_df: DataFrame, source: SourceLike, target: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain ``service_status``: each service's milestones, latest state and its timestamp."""

    def process_batch(store: Store, batch_df: DataFrame, _batch_id: int) -> None:
        batch_source = open_source(store.spark, source).replacing(
            estado_servicio=batch_df
        )
        milestones_df = aggregate_milestones(get_valid_changes(batch_source))
        store.accumulate(
            SERVICE_STATUS, milestones_df, ["id_servicio"], merge_milestones
        )

    return start_incremental_query(
        changes_df, target, SERVICE_STATUS, process_batch, every
    )


def ingest_history(
    changes_df: DataFrame, source: SourceLike, target: str, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate valid changes into ``clean_history``; quarantine invalid ones with a reason."""
    dedup_keys = ["date", "id_servicio", "id_estado", "ts"]

    def process_batch(store: Store, batch_df: DataFrame, _batch_id: int) -> None:
        batch_source = open_source(store.spark, source).replacing(
            estado_servicio=batch_df
        )
        state_names_df = batch_source.catalog("estado").select(
            col("id").alias("id_estado"),
            clean_text(col("nombre")).alias("nombre_estado"),
        )
        enriched_df = (
            get_valid_changes(batch_source).distinct().join(state_names_df, "id_estado")
        )
        dated_df = enriched_df.withColumn("date", col("ts").cast("date"))
        clean_df = checkpoint(dated_df.select(*dedup_keys, "nombre_estado"))
        store.create(CLEAN_HISTORY, clean_df.schema)
        existing_df = store.read_matching(CLEAN_HISTORY, clean_df.select(*dedup_keys))
        invalid_df = validate_history(batch_source).filter(col("reason").isNotNull())
        run_all(
            store.spark,
            lambda: store.append(
                CLEAN_HISTORY, clean_df.join(existing_df, dedup_keys, "left_anti")
            ),
            lambda: store.append(QUARANTINED_HISTORY, invalid_df),
        )

    return start_incremental_query(
        changes_df, target, CLEAN_HISTORY, process_batch, every
    )
