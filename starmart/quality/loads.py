"""Fact load audits: loaded rows, rejected rows and nullified outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
    zeroifnull,
)

from starmart.functions.clock import is_time_of_day
from starmart.operators.profile import profile_columns
from starmart.operators.quantiles import nearest_rank_percentiles
from starmart.operators.ranking import global_row_number
from starmart.operators.stacking import create_literal_df, union_all
from starmart.plans import incidents, services
from starmart.plans.calendar import in_calendar
from starmart.plans.counters import outlier_count_aggregates, count_incidents_by_outcome
from starmart.plans.lifecycle import unpivot_durations
from starmart.plans.star import FACT_INCIDENTS, FACT_SERVICES
from starmart.reports.mart import MartLike, open_mart
from starmart.rules import DEFAULT_RULES, DURATIONS, LoadRules
from starmart.session import run_concurrently
from starmart.sources.operational import Source, SourceLike, open_source
from starmart.sources.scratch import checkpoint
from starmart.sources.store import Store

_BURST_MEASURE = "incidents_per_service_day"


def load_counters(
    spark: SparkSession, source: SourceLike, *, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the counters a refresh would report, one row per fact and counter, without loading.

    For each fact, ``source_rows`` equals ``loaded`` plus the dropped rows.
    """
    source = open_source(spark, source)
    is_loadable = services.is_loadable(rules)
    uncapped = services.with_milestones(
        services.normalize_requests(source.table("servicio")), source
    )
    loadable_durations = {
        name: when(is_loadable, col(name)) for name in DURATIONS.values()
    }
    reports = incidents.reports(source.table("novedad"), rules.incident_zone)
    counters = {
        FACT_SERVICES: uncapped.withColumns(loadable_durations).agg(
            count("*").alias("source_rows"),
            count_if(~is_loadable).alias("dropped_no_date_or_hour"),
            count_if(is_loadable).alias("loaded"),
            *outlier_count_aggregates(rules),
        ),
        FACT_INCIDENTS: count_incidents_by_outcome(reports, in_calendar(rules), rules),
    }
    return union_all(
        df.unpivot(lit(fact.name).alias("table_name"), df.columns, "counter", "value")
        for fact, df in counters.items()
    )


def _get_rejected_services(source: Source, rules: LoadRules) -> DataFrame:
    reason = (
        when(col("date").isNull(), "no_date")
        .when(~is_time_of_day(col("hora_solicitud")), "bad_time")
        .when(~in_calendar(rules), "outside_calendar")
    )
    requests = source.table("servicio").withColumn("date", col("fecha_solicitud"))
    return requests.withColumn("reason", reason).filter(col("reason").isNotNull())


def _get_rejected_incidents(source: Source, rules: LoadRules) -> DataFrame:
    within_limit = incidents.cap_incidents_per_service_day(
        source.table("novedad"), rules
    )
    flagged = incidents.reports(source.table("novedad"), rules.incident_zone).join(
        within_limit.select("id_novedad", lit(True).alias("kept")), "id_novedad", "left"
    )
    reason = (
        when(col("id_servicio").isNull(), "no_service")
        .when(col("date").isNull(), "no_date")
        .when(col("kept").isNull(), "burst")
        .when(~in_calendar(rules), "outside_calendar")
    )
    validation_results = flagged.select(
        col("id_novedad").alias("id"), "date", reason.alias("reason")
    )
    return source.table("novedad").join(
        validation_results.filter(col("reason").isNotNull()), "id"
    )


def quarantine_dropped_rows(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Quarantine rejected services and incidents, and list them with their rejection reasons.

    The tables ``quarantine_servicio`` and ``quarantine_novedad`` in ``target`` keep all source
    columns, so that the rows can be repaired. A rerun overwrites both tables.
    """
    source, quarantine = open_source(spark, source), Store(spark, target)
    rejection_queries = {
        "servicio": _get_rejected_services,
        "novedad": _get_rejected_incidents,
    }

    def write_quarantine_table(table: str) -> DataFrame:
        quarantine.replace(
            f"quarantine_{table}", rejection_queries[table](source, rules)
        )
        return quarantine.read(f"quarantine_{table}").select(
            lit(table).alias("source_table"),
            col("id").alias("source_id"),
            "reason",
            "date",
        )

    rejected = union_all(
        run_concurrently(spark, write_quarantine_table, list(rejection_queries))
    )
    quarantine.commit()
    return rejected


def calibrate_outlier_caps(
    spark: SparkSession, source: SourceLike, *, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each duration cap and the burst limit with its measure's exact 99th percentile."""
    source = open_source(spark, source)
    uncapped = services.with_milestones(
        services.normalize_requests(source.table("servicio")), source
    )
    valid_reports = incidents.get_valid_reports(
        source.table("novedad"), rules.incident_zone
    )
    service_day_counts = valid_reports.groupBy(*incidents.SERVICE_DAY_KEYS).count()
    burst_sizes = service_day_counts.select(
        lit(_BURST_MEASURE).alias("measure"), col("count").cast("double").alias("value")
    )
    values = unpivot_durations(checkpoint(uncapped.select(*DURATIONS.values())))
    values = values.unionByName(checkpoint(burst_sizes))

    limits = {measure: rules.cap(measure) for measure in DURATIONS}
    limits[_BURST_MEASURE] = rules.burst_limit
    caps = create_literal_df(spark, limits.items(), "measure string, cap int")
    outlier_stats = (
        values.join(broadcast(caps), "measure")
        .groupBy("measure")
        .agg(
            count_if(col("value") > col("cap")).alias("above_cap"),
            F.max("value").alias("maximum"),
        )
    )
    percentiles = nearest_rank_percentiles(values, ["measure"], [99])
    return (
        caps.join(outlier_stats, "measure", "left")
        .join(percentiles, "measure", "left")
        .select(
            "measure",
            "cap",
            zeroifnull("n").alias("observations"),
            zeroifnull("above_cap").alias("above_cap"),
            "p99",
            "maximum",
        )
    )


def profile_service_fact(spark: SparkSession, data: MartLike) -> DataFrame:
    """Profile the service fact: categorical frequencies and numeric mean, spread and quartiles."""
    categorical_columns = [
        "id_servicio",
        "date",
        "id_sede",
        "id_mensajero",
        "id_estado",
        "es_prueba",
    ]
    numeric_columns = [
        "hora",
        "cantidad_servicios",
        "cantidad_paquetes",
        *DURATIONS.values(),
    ]
    fact = checkpoint(
        open_mart(spark, data).services(*categorical_columns, *numeric_columns)
    )
    return profile_columns(fact, categorical_columns, numeric_columns)


def latest_services(
    spark: SparkSession,
    source: SourceLike,
    *,
    limit: int = 100,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the latest loadable services by request time and their state, for freshness checks."""
    source = open_source(spark, source)
    newest_first = [desc("ts_solicitud"), desc("id_servicio")]
    requests = services.get_loadable_requests(source, rules).select(
        "id_servicio", "ts_solicitud"
    )
    latest = checkpoint(requests.orderBy(*newest_first).limit(limit))
    filtered_source = services.filter_source_by_service_ids(
        source, latest, "estado_servicio"
    )
    return services.with_milestones(latest, filtered_source).select(
        global_row_number(*newest_first).alias("position"), *latest.columns, "id_estado"
    )
