"""Reports on incident frequency, location and impact on service duration."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lit,
    sort_array,
    trunc,
    try_divide,
    when,
)

from starmart.functions.clock import minutes_between
from starmart.operators.lookups import lookup
from starmart.operators.ordered import running_last, with_preceding
from starmart.operators.ranking import global_row_number
from starmart.operators.slicing import aggregate_by_slice
from starmart.operators.stacking import union_all
from starmart.plans.incidents import (
    get_loadable_incidents,
    get_valid_reports,
    with_resolved_incident_type,
)
from starmart.plans.lifecycle import get_valid_changes
from starmart.plans.star import DIM_COURIER, DIM_INCIDENT_TYPE, DIM_LOCATION
from starmart.reports.mart import LiveMart, MartLike, open_mart
from starmart.rules import (
    DEFAULT_RULES,
    DURATIONS,
    INCIDENT,
    LOCAL_ZONE,
    UNKNOWN_ID,
    LoadRules,
)
from starmart.sources.operational import Source, SourceLike, open_source
from starmart.sources.scratch import checkpoint, materialize_to_parquet

# Slices of the incident fact, mapped to (dimension, id column, name column).
_SLICES = {
    "type": (DIM_INCIDENT_TYPE, "id_tipo_novedad", "nombre"),
    "client": (DIM_LOCATION, "id_cliente", "nombre_cliente"),
    "courier": (DIM_COURIER, "id_mensajero", "nombre"),
}


def top_incident_types(spark: SparkSession, data: MartLike) -> DataFrame:
    """Rank the observed incident types by frequency, with their share of all incidents."""
    mart = open_mart(spark, data)
    by_type = mart.incidents("id_tipo_novedad").groupBy("id_tipo_novedad")
    counts = by_type.agg(count("*").alias("incidents"))
    return (
        mart.dimension(DIM_INCIDENT_TYPE)
        .join(counts, "id_tipo_novedad")
        .withColumns(
            {
                "share": col("incidents")
                / F.sum("incidents").over(Window.partitionBy()),
                "position": global_row_number(desc("incidents"), "id_tipo_novedad"),
            }
        )
    )


def incident_slices(spark: SparkSession, data: MartLike) -> DataFrame:
    """Count total and test incidents by type, by client and by reporting courier."""
    mart = open_mart(spark, data)
    id_cols = {name: id_col for name, (_, id_col, _) in _SLICES.items()}
    totals = aggregate_by_slice(
        mart.incidents(*id_cols.values(), "es_prueba"),
        {name: col(id_col) for name, id_col in id_cols.items()},
        {"incidents": count("*"), "test_incidents": count_if("es_prueba")},
        member_type="bigint",
    )
    member_names = union_all(
        mart.dimension(*spec).toDF("member", "name").withColumn("slice", lit(name))
        for name, spec in _SLICES.items()
    )
    named_totals = member_names.distinct().join(totals, ["slice", "member"])
    return named_totals.withColumnsRenamed(
        {"member": "member_id", "name": "member_name"}
    )


def incident_rate_by_site_month(spark: SparkSession, data: MartLike) -> DataFrame:
    """Compute counts and the incident rate for each site and month with services or incidents."""
    mart = open_mart(spark, data)
    group_cols = ["id_sede", "year", "month"]
    events = mart.services(*group_cols).withColumn("is_service", lit(True))
    events = events.unionByName(
        mart.incidents(*group_cols).withColumn("is_service", lit(False))
    )
    service_count = count_if("is_service")
    incident_count = count_if(~col("is_service"))
    return events.groupBy(*group_cols).agg(
        service_count.alias("services"),
        incident_count.alias("incidents"),
        try_divide(100 * incident_count, service_count).alias("incidents_per_100"),
    )


def recurring_incidents(
    spark: SparkSession, data: MartLike, *, min_months: int = 3
) -> DataFrame:
    """Find runs of consecutive months with incidents per site and type, excluding unknown members."""
    group_cols = ["id_sede", "id_tipo_novedad"]
    monthly_counts = (
        open_mart(spark, data)
        .incidents(*group_cols, "date")
        .filter((col("id_sede") != UNKNOWN_ID) & (col("id_tipo_novedad") != UNKNOWN_ID))
        .groupBy(*group_cols, trunc("date", "month").alias("month"))
        .count()
    )
    # Gaps and islands: subtracting the row number maps consecutive months to the same date.
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy("month"))
    runs = (
        monthly_counts.withColumn("run", add_months("month", -row_number))
        .groupBy(*group_cols, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("months"),
            F.sum("count").alias("incidents"),
        )
    )
    return runs.filter(col("months") >= min_months).drop("run")


def _get_incident_types_per_service(source: Source, rules: LoadRules) -> DataFrame:
    incidents = with_resolved_incident_type(
        get_loadable_incidents(source, rules), source
    )
    return incidents.select("id_servicio", "id_tipo_novedad")


def incident_delay_impact(
    spark: SparkSession, source: SourceLike, *, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Compare the mean total duration per incident type with that of incident-free services."""
    source = open_source(spark, source)
    duration_col = DURATIONS["total"]
    incident_type = col("id_tipo_novedad")
    durations = (
        LiveMart(source, rules)
        .services("id_servicio", duration_col)
        .filter(col(duration_col).isNotNull())
    )
    means = (
        durations.join(
            _get_incident_types_per_service(source, rules).distinct(),
            "id_servicio",
            "left",
        )
        .groupBy(incident_type)
        .agg(count("*").alias("services"), avg(duration_col).alias("mean_minutes"))
    )
    # The global window has only one row per type. The null type holds the incident-free services.
    baseline = F.max(when(incident_type.isNull(), col("mean_minutes"))).over(
        Window.partitionBy()
    )
    comparison = means.withColumn("baseline_minutes", baseline).filter(
        incident_type.isNotNull()
    )
    return comparison.withColumn(
        "ratio", try_divide("mean_minutes", "baseline_minutes")
    )


def incident_type_pairs(
    spark: SparkSession, source: SourceLike, *, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of incident types on the same service.

    Services are pre-aggregated by their set of types. Pairs are generated from those sets, whose
    number is bounded by the fixed list of types rather than by the number of services.
    """
    service_types = _get_incident_types_per_service(
        open_source(spark, source), rules
    ).filter(col("id_tipo_novedad") != UNKNOWN_ID)
    type_sets = service_types.groupBy("id_servicio").agg(
        sort_array(collect_set("id_tipo_novedad")).alias("types")
    )
    type_sets = checkpoint(type_sets.groupBy("types").count())
    exploded = type_sets.withColumn("type_a", explode("types"))
    type_counts = exploded.groupBy("type_a").agg(F.sum("count").alias("services_a"))
    pair_counts = (
        exploded.withColumn(
            "type_b", explode(F.filter("types", lambda b: b > col("type_a")))
        )
        .groupBy("type_a", "type_b")
        .agg(F.sum("count").alias("services_both"))
    )
    expected_count = (
        col("services_a") / type_sets.agg(F.sum("count")).scalar() * col("services_b")
    )
    return (
        pair_counts.join(type_counts, "type_a")
        .join(type_counts.toDF("type_b", "services_b"), "type_b")
        .select(*pair_counts.columns, "services_a", "services_b")
        .withColumn("lift", col("services_both") / expected_count)
    )


def incident_state_at_time(
    spark: SparkSession, source: SourceLike, *, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the service's latest stage as of each incident, and the minutes since reaching it.

    ``zone`` is the time zone of the state history's local timestamps. The as-of join sorts
    incidents and state changes into one timeline per service, which avoids comparing each incident
    with every state change of its service.
    """
    source = open_source(spark, source)
    incidents = get_valid_reports(source.table("novedad"), zone)
    incidents = incidents.select("id_novedad", "id_servicio", "ts")
    affected_service_ids = materialize_to_parquet(
        incidents.select("id_servicio").distinct()
    )
    changes = get_valid_changes(source).filter(col("id_estado") != INCIDENT)
    key_usage = source.table("estado_servicio").withColumnRenamed(
        "servicio_id", "id_servicio"
    )
    changes = lookup(
        changes,
        affected_service_ids,
        "id_servicio",
        "ts",
        how="left_semi",
        usage=key_usage,
    )
    timeline = with_preceding(
        changes.withColumn("reached", col("ts")).unionByName(
            incidents, allowMissingColumns=True
        ),
        "id_servicio",
        ["ts", asc_nulls_last("id_estado")],
        stage=running_last("id_estado"),
        ts_estado=running_last("reached"),
    )
    return timeline.filter(col("id_novedad").isNotNull()).select(
        "id_novedad",
        "id_servicio",
        col("ts").alias("ts_local"),
        coalesce("stage", lit(UNKNOWN_ID)).alias("id_estado"),
        "ts_estado",
        minutes_between(col("ts_estado"), col("ts")).alias("minutes_since"),
    )
