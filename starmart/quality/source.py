"""Detect data quality issues in the operational tables that explain gaps in the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from starmart.functions.clock import minutes_between, try_combine_date_time
from starmart.functions.text import whole_number
from starmart.operators.integrity import reference_faults
from starmart.operators.ordered import running_last, with_preceding
from starmart.operators.sizing import estimate_num_partitions
from starmart.plans.lifecycle import validate_history
from starmart.plans.services import get_loadable_requests, with_site
from starmart.rules import DEFAULT_RULES, MILESTONES, UNKNOWN_ID, LoadRules
from starmart.sources.operational import SCHEMAS, SourceLike, open_source

# All foreign keys between the operational tables, mapping (table, column) to (table, primary key).
FOREIGN_KEYS = {
    ("servicio", "mensajero_id"): ("mensajero", "id"),
    ("servicio", "cliente_id"): ("cliente", "cliente_id"),
    ("servicio", "usuario_id"): ("usuario", "id"),
    ("servicio", "tipo_vehiculo_id"): ("tipo_vehiculo", "id"),
    ("estado_servicio", "servicio_id"): ("servicio", "id"),
    ("estado_servicio", "estado_id"): ("estado", "id"),
    ("documento", "servicio_id"): ("servicio", "id"),
    ("novedad", "servicio_id"): ("servicio", "id"),
    ("novedad", "mensajero_id"): ("mensajero", "id"),
    ("novedad", "tipo_novedad_id"): ("tipo_novedad", "id"),
    ("usuario", "sede_id"): ("sede", "sede_id"),
    ("sede", "cliente_id"): ("cliente", "cliente_id"),
    ("sede", "ciudad_id"): ("ciudad", "ciudad_id"),
    ("mensajero", "ciudad_operacion_id"): ("ciudad", "ciudad_id"),
}


def source_reference_audit(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report null and orphan values for every foreign key between the operational tables."""
    source = open_source(spark, source)
    return reference_faults(
        {name: source.table(name) for name in SCHEMAS}, FOREIGN_KEYS
    )


def history_anomalies(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find services with invalid or duplicate history rows, or skipped or out-of-order stages."""
    source = open_source(spark, source)
    is_valid = col("reason").isNull()
    state = col("state")
    history = validate_history(source).filter(col("servicio_id").isNotNull())
    num_partitions = estimate_num_partitions(source.table("estado_servicio"))
    changes = history.select(
        col("servicio_id").alias("id_servicio"),
        when(is_valid, col("estado_id")).alias("state"),
        when(is_valid, try_combine_date_time(col("fecha"), col("hora"))).alias("ts"),
        when(~is_valid, spark_partition_id()).alias("origin"),
    )
    # Group by change first to reduce skew; a service's invalid rows become one null change per
    # input partition. Most changes are distinct, so map-side aggregation would save little.
    partitioned = changes.withColumn(
        "part", pmod(F.hash(*changes.columns), lit(num_partitions))
    )
    partitioned = partitioned.drop("origin").repartitionById(num_partitions, "part")
    change_counts = partitioned.groupBy(*partitioned.columns).count()
    row_count = col("count")
    count_exprs = {
        "history_rows": row_count,
        "unusable_rows": when(state.isNull(), row_count).otherwise(0),
        "repeated_rows": when(state.isNull(), 0).otherwise(row_count - 1),
    }
    per_partition = change_counts.groupBy("part", "id_servicio").agg(
        *(F.sum(expr).alias(name) for name, expr in count_exprs.items()),
        *(
            F.min(when(state == stage, col("ts"))).alias(name)
            for stage, name in MILESTONES.items()
        ),
    )
    per_service = (
        per_partition.repartition(num_partitions, "id_servicio")
        .groupBy("id_servicio")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            *(F.min(name).alias(name) for name in MILESTONES.values()),
        )
    )
    milestones = [col(name) for name in MILESTONES.values()]
    skipped_count = lit(0)
    out_of_order = lit(False)
    min_following_ts = milestones[-1]
    for milestone_ts in reversed(milestones[:-1]):
        skipped_count += (milestone_ts.isNull() & min_following_ts.isNotNull()).cast(
            "int"
        )
        out_of_order |= coalesce(min_following_ts < milestone_ts, lit(False))
        min_following_ts = least(min_following_ts, milestone_ts)
    flagged = per_service.withColumns(
        {"skipped_stages": skipped_count, "out_of_order": out_of_order}
    )
    anomaly_count = col("unusable_rows") + col("repeated_rows") + col("skipped_stages")
    return flagged.filter((anomaly_count > 0) | col("out_of_order")).drop(
        *MILESTONES.values()
    )


def client_attribution_mismatch(
    spark: SparkSession, source: SourceLike, *, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Count services whose billed client differs from the reported one (the requester's site's)."""
    source = open_source(spark, source)
    requests_with_site = with_site(get_loadable_requests(source, rules), source)
    return (
        requests_with_site.fillna({"billed_client": UNKNOWN_ID})
        .filter(col("billed_client") != col("id_cliente"))
        .groupBy("billed_client", col("id_cliente").alias("reported_client"))
        .agg(
            count("*").alias("services"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def parse_numeric_ids(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each client's raw tax id and its integer value, or -1 if it cannot be parsed."""
    parsed_tax_id = whole_number(col("nit_cliente"))
    clients = open_source(spark, source).table("cliente")
    return clients.select(
        col("cliente_id").alias("id_cliente"),
        "nit_cliente",
        coalesce(parsed_tax_id, lit(UNKNOWN_ID)).alias("nit_numero"),
        parsed_tax_id.isNotNull().alias("is_numeric"),
    )


def double_submitted_services(
    spark: SparkSession,
    source: SourceLike,
    *,
    within_minutes: float = 15,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Find loadable services that duplicate a recent order and so may inflate demand.

    Orders match on requester, billed client, courier and vehicle type, treating nulls as equal.
    Each service is compared only with the previous match, ignoring other orders in between.
    """
    source = open_source(spark, source)
    match_key = struct("billed_client", "id_mensajero", "id_tipo_vehiculo").alias(
        "order"
    )
    current_request = struct(match_key, "ts_solicitud", "id_servicio").alias("this")
    requests = (
        get_loadable_requests(source, rules)
        .select("id_usuario", current_request)
        .dropna()
    )
    with_previous = with_preceding(
        requests, "id_usuario", ["this"], previous=running_last("this")
    )
    gap_minutes = minutes_between(
        col("previous.ts_solicitud"), col("this.ts_solicitud")
    )
    is_same_order = col("this.order") == col("previous.order")
    return with_previous.filter(is_same_order & (gap_minutes <= within_minutes)).select(
        "this.id_servicio",
        col("previous.id_servicio").alias("repeats_service"),
        "id_usuario",
        "this.ts_solicitud",
        gap_minutes.alias("minutes_after"),
    )
