"""Derive each service's milestones and durations from the state history."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from starmart.functions.clock import combine_date_time, is_time_of_day, minutes_between
from starmart.operators.lookups import filter_by_ids
from starmart.rules import DURATIONS, MILESTONES, PHASES, UNKNOWN_ID, LoadRules
from starmart.sources.operational import Source, SourceLike, open_source


def get_timestamped_changes(history: DataFrame) -> DataFrame:
    """Return ``id_servicio``, ``id_estado`` and ``ts`` for rows with a service and a valid time."""
    valid_history = history.dropna(subset=["servicio_id", "fecha"]).filter(
        is_time_of_day(col("hora"))
    )
    return valid_history.select(
        col("servicio_id").alias("id_servicio"),
        col("estado_id").alias("id_estado"),
        combine_date_time(col("fecha"), col("hora")).alias("ts"),
    )


def get_valid_changes(source: Source) -> DataFrame:
    """Return timestamped changes with a known state, including duplicates and test rows."""
    changes = get_timestamped_changes(source.table("estado_servicio"))
    return filter_by_ids(changes, "id_estado", source.catalog("estado").select("id"))


def validate_history(source: Source) -> DataFrame:
    """Return every history row with an added rejection ``reason``, which is null for valid rows."""
    states = source.catalog("estado").select(col("id").alias("listed"))
    history = source.table("estado_servicio")
    reason = (
        when(col("servicio_id").isNull(), "no_service")
        .when(col("fecha").isNull(), "no_date")
        .when(~is_time_of_day(col("hora")), "bad_time")
        .when(col("listed").isNull(), "unlisted_state")
    )
    joined = history.join(states, col("estado_id") == col("listed"), "left")
    return joined.select(*history.columns, reason.alias("reason"))


def to_milestone_rows(changes: DataFrame) -> DataFrame:
    """Convert each state change to a partial milestone row that reflects only that change."""
    state, ts = col("id_estado"), col("ts")
    return changes.select(
        "id_servicio",
        *(when(state == stage, ts).alias(name) for stage, name in MILESTONES.items()),
        state.alias("id_estado_actual"),
        ts.alias("ts_actual"),
    )


def milestone_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge a service's milestone rows into one.

    Row order and duplicates do not affect the result. Timestamp ties for the current state go to
    the highest state id.
    """
    latest = F.max(struct("ts_actual", "id_estado_actual"))
    return [
        *(F.min(name).alias(name) for name in MILESTONES.values()),
        latest["id_estado_actual"].alias("id_estado_actual"),
        latest["ts_actual"].alias("ts_actual"),
    ]


def merge_milestones(partial_milestones: DataFrame) -> DataFrame:
    """Merge milestone rows in one shuffle. Partial aggregation cuts a hot key to a row per task."""
    return partial_milestones.groupBy("id_servicio").agg(*milestone_aggregates())


def aggregate_milestones(changes: DataFrame) -> DataFrame:
    """Return each service's earliest timestamp per stage and its latest state and timestamp."""
    return merge_milestones(to_milestone_rows(changes))


def with_state_and_durations(services: DataFrame) -> DataFrame:
    """Add ``id_estado`` and the uncapped durations to rows with milestones and ``ts_solicitud``.

    The total duration runs from start (falling back to assignment) to closure (falling back to
    delivery). If that is null, it runs from request to closure.
    """
    milestones = [col(name) for name in MILESTONES.values()]
    started, assigned, _, delivered, closed = milestones
    phase_durations = {
        name: minutes_between(start, end)
        for name, (start, end) in zip(
            PHASES.values(), pairwise(milestones), strict=True
        )
    }
    total_duration = coalesce(
        minutes_between(coalesce(started, assigned), coalesce(closed, delivered)),
        minutes_between(col("ts_solicitud"), closed),
    )
    state = coalesce("id_estado_actual", lit(UNKNOWN_ID))
    return services.withColumns(
        {"id_estado": state, DURATIONS["total"]: total_duration, **phase_durations}
    )


def exceeds_cap(measure: str, rules: LoadRules) -> Column:
    """Return whether a duration is strictly greater than its outlier cap."""
    return col(DURATIONS[measure]) > rules.cap(measure)


def nullify_outliers(services: DataFrame, rules: LoadRules) -> DataFrame:
    """Set each duration above its cap to null, keeping the row and its other durations."""
    cleaned_durations = {
        name: when(~exceeds_cap(measure, rules), col(name))
        for measure, name in DURATIONS.items()
    }
    return services.withColumns(cleaned_durations)


def service_milestones(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return when each service in the history first reached each stage, and its current state."""
    return aggregate_milestones(get_valid_changes(open_source(spark, source)))


def unpivot_durations(services: DataFrame, *keys: str) -> DataFrame:
    """Return one row per service and duration: ``keys``, ``measure`` and ``value`` in minutes."""
    measures = [col(name).alias(measure) for measure, name in DURATIONS.items()]
    return services.unpivot(list(keys), measures, "measure", "value")
