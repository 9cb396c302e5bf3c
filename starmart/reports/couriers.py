"""Courier workload and speed reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    hour,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    try_divide,
)

from starmart.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    from_micros,
    to_micros,
)
from starmart.operators.ordered import (
    running_max,
    running_last,
    number_rows,
    total,
    with_preceding,
)
from starmart.plans.calendar import build_hour_dimension
from starmart.plans.services import (
    get_loadable_requests,
    with_resolved_courier,
    with_milestones,
)
from starmart.plans.star import DIM_COURIER
from starmart.reports.mart import MartLike, open_mart
from starmart.rules import (
    ASSIGNED,
    DEFAULT_RULES,
    DELIVERED,
    DURATIONS,
    FINISHED_STATES,
    MILESTONES,
    UNKNOWN_ID,
    LoadRules,
)
from starmart.sources.operational import Source, SourceLike, open_source

# Longer assignment-to-delivery intervals are treated as missed state updates and excluded.
MAX_JOB_MINUTES = 2880


def top_couriers(
    spark: SparkSession,
    data: MartLike,
    *,
    finished_states: Sequence[int] = FINISHED_STATES
) -> DataFrame:
    """Rank all couriers with finished services by their count, including mean total duration."""
    mart = open_mart(spark, data)
    totals = (
        mart.services("id_mensajero", "id_estado", DURATIONS["total"])
        .filter(col("id_estado").isin(*finished_states))
        .groupBy("id_mensajero")
        .agg(
            count("*").alias("finished"),
            avg(DURATIONS["total"]).alias("mean_total_minutes"),
        )
    )
    courier_names = mart.dimension(DIM_COURIER, "id_mensajero", "nombre")
    order_by = [desc("finished"), "id_mensajero"]
    return number_rows(courier_names.join(totals, "id_mensajero"), order_by, "position")


def courier_scorecard(spark: SparkSession, data: MartLike) -> DataFrame:
    """Return every courier's workload, speed, incidents and rank within their operating city."""
    mart = open_mart(spark, data)
    delivery_column = DURATIONS["entrega"]
    services = mart.services(
        "id_mensajero", "id_estado", "date", "cantidad_paquetes", delivery_column
    )
    workload = services.groupBy("id_mensajero").agg(
        count("*").alias("services"),
        count_if(col("id_estado").isin(*FINISHED_STATES)).alias("finished"),
        F.sum("cantidad_paquetes").alias("packages"),
        count_distinct("date").alias("active_days"),
        avg(delivery_column).alias("mean_delivery_minutes"),
    )
    incidents_by_courier = mart.incidents("id_mensajero").groupBy("id_mensajero")
    scorecards = (
        mart.dimension(DIM_COURIER, "id_mensajero", "id_ciudad_operacion")
        .join(workload, "id_mensajero", "left")
        .join(
            incidents_by_courier.agg(count("*").alias("incidents")),
            "id_mensajero",
            "left",
        )
        .fillna(0, ["services", "finished", "packages", "active_days", "incidents"])
        .withColumn("incidents_per_100", try_divide(100 * col("incidents"), "services"))
    )
    order_by = [desc("finished"), "id_mensajero"]
    rank_input = scorecards.withColumn("one", lit(1))
    ranked = with_preceding(
        rank_input, "id_ciudad_operacion", order_by, ahead=total("one")
    )
    return ranked.select(*scorecards.columns, (col("ahead") + 1).alias("city_position"))


def get_courier_job_intervals(source: Source, rules: LoadRules) -> DataFrame:
    """Return each known courier's assignment-to-delivery intervals, in microseconds."""
    requests = with_resolved_courier(get_loadable_requests(source, rules), source)
    assigned_requests = requests.filter(col("id_mensajero") != UNKNOWN_ID)
    intervals = with_milestones(assigned_requests, source).select(
        "id_mensajero",
        to_micros(col(MILESTONES[ASSIGNED])).alias("start"),
        to_micros(col(MILESTONES[DELIVERED])).alias("end"),
    )
    duration_micros = col("end") - col("start")
    return intervals.filter(
        duration_micros.between(1, MAX_JOB_MINUTES * MICROS_PER_MINUTE)
    )


def courier_busy_hours(
    spark: SparkSession, source: SourceLike, *, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return job minutes, courier busy minutes and the number of busy couriers per hour of day.

    A job contributes to ``busy_minutes`` only after all of the courier's earlier jobs have ended,
    so overlapping time is counted once.
    """
    jobs = get_courier_job_intervals(open_source(spark, source), rules)
    jobs = with_preceding(
        jobs, "id_mensajero", ["start"], busy_until=running_max("end")
    )
    first_hour = col("start") - pmod("start", lit(MICROS_PER_HOUR))
    hours = sequence(first_hour, col("end") - 1, lit(MICROS_PER_HOUR))
    job_hours = jobs.withColumn("hour", explode(hours))

    def sum_overlap_minutes(start: Column) -> Column:
        overlap = least("end", col("hour") + MICROS_PER_HOUR) - greatest(start, "hour")
        return F.sum(greatest(overlap, lit(0)).cast("double")) / MICROS_PER_MINUTE

    totals = job_hours.groupBy(hour(from_micros(col("hour"))).alias("hora")).agg(
        sum_overlap_minutes(col("start")).alias("job_minutes"),
        sum_overlap_minutes(greatest("start", "busy_until")).alias("busy_minutes"),
        count_distinct("id_mensajero").alias("couriers"),
    )
    return (
        build_hour_dimension(spark)
        .select("hora")
        .join(totals, "hora", "left")
        .fillna(0)
    )


def courier_peak_load(
    spark: SparkSession, source: SourceLike, *, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return each courier's peak concurrent jobs, first peak time and overlapping job count.

    Uses a sweep line over start (+1) and end (-1) events. Ends sort first on ties, so a job that
    starts exactly when another ends does not overlap it.
    """
    jobs = get_courier_job_intervals(open_source(spark, source), rules)
    events = jobs.select(
        "id_mensajero",
        stack(lit(2), "start", lit(1), "end", lit(-1)).alias("at", "step"),
    )
    running_totals = with_preceding(
        events,
        "id_mensajero",
        ["at", "step"],
        running=total("step"),
        last_step=running_last("step"),
    )
    step = col("step")
    active_jobs = col("running") + step
    is_isolated_job_end = (active_jobs == 0) & (col("last_step") == 1)
    return running_totals.groupBy("id_mensajero").agg(
        count_if(step == 1).alias("jobs"),
        F.max(active_jobs).alias("peak_jobs"),
        from_micros(F.min(struct(-active_jobs, "at"))["at"]).alias("first_peak_at"),
        (count_if(step == 1) - count_if(is_isolated_job_end)).alias("overlapping_jobs"),
    )
