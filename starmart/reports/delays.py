"""Reports on service durations and lifecycle bottlenecks."""

from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    inline,
    lit,
    month,
    struct,
    try_divide,
    when,
    year,
)

from starmart.functions.clock import minutes_between
from starmart.operators.ordered import running_last, with_preceding_and_partition_info
from starmart.operators.quantiles import interpolated_percentiles
from starmart.operators.ranking import global_row_number
from starmart.plans.lifecycle import unpivot_durations, get_valid_changes
from starmart.plans.services import get_loadable_requests, with_milestones
from starmart.reports.mart import MartLike, open_mart
from starmart.rules import DEFAULT_RULES, DURATIONS, MILESTONES, PHASES, LoadRules
from starmart.sources.operational import SourceLike, open_source
from starmart.sources.scratch import checkpoint

_TOTAL_DURATION_COLUMN = DURATIONS["total"]
_FUNNEL_STEPS = ("started", "assigned", "picked_up", "delivered", "closed")


def avg_delivery_time(spark: SparkSession, data: MartLike) -> DataFrame:
    """Return one row with the service count, the count with a total duration, and its mean."""
    return (
        open_mart(spark, data)
        .services(_TOTAL_DURATION_COLUMN)
        .agg(
            count("*").alias("services"),
            count(_TOTAL_DURATION_COLUMN).alias("timed_services"),
            avg(_TOTAL_DURATION_COLUMN).alias("mean_total_minutes"),
        )
    )


def phase_bottleneck(spark: SparkSession, data: MartLike) -> DataFrame:
    """Rank the four phases by mean duration, slowest first."""
    phase_stats = [
        struct(
            lit(step).alias("step"),
            lit(phase).alias("phase"),
            count(duration_col).alias("timed_services"),
            avg(duration_col).alias("mean_minutes"),
        )
        for step, (phase, duration_col) in enumerate(PHASES.items())
    ]
    totals = (
        open_mart(spark, data)
        .services(*PHASES.values())
        .agg(array(*phase_stats).alias("phases"))
    )
    position = global_row_number(desc_nulls_last("mean_minutes"), "step")
    return totals.select(inline("phases")).withColumn("position", position).drop("step")


def sla_compliance(
    spark: SparkSession, data: MartLike, *, target_minutes: int = 120
) -> DataFrame:
    """Compute the share of timed services within ``target_minutes`` per client and month."""
    group_cols = ["id_cliente", "year", "month"]
    timed_count = count(_TOTAL_DURATION_COLUMN)
    on_time_count = count_if(col(_TOTAL_DURATION_COLUMN) <= target_minutes)
    return (
        open_mart(spark, data)
        .services(*group_cols, _TOTAL_DURATION_COLUMN)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("services"),
            timed_count.alias("timed_services"),
            on_time_count.alias("on_time"),
            try_divide(on_time_count, timed_count).alias("compliance"),
            F.max(_TOTAL_DURATION_COLUMN).alias("worst_minutes"),
        )
    )


def phase_percentiles_by_city(spark: SparkSession, data: MartLike) -> DataFrame:
    """Compute the exact p50, p90 and p99 of each duration per city."""
    durations = checkpoint(
        open_mart(spark, data).services("id_ciudad", *DURATIONS.values())
    )
    unpivoted = unpivot_durations(durations, "id_ciudad")
    percentiles = interpolated_percentiles(
        unpivoted, ["id_ciudad", "measure"], [50, 90, 99]
    )
    return percentiles.withColumnRenamed("n", "timed_services")


def lifecycle_funnel(
    spark: SparkSession, source: SourceLike, *, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Count services per request month that reached each stage, all stages in order, or none."""
    source = open_source(spark, source)
    services = with_milestones(get_loadable_requests(source, rules), source)
    stages = [col(name) for name in MILESTONES.values()]
    is_in_order = reduce(
        and_, (earlier <= later for earlier, later in pairwise(stages))
    )
    return services.groupBy(
        year("date").alias("year"), month("date").alias("month")
    ).agg(
        count("*").alias("services"),
        *(
            count(stage).alias(step)
            for step, stage in zip(_FUNNEL_STEPS, stages, strict=True)
        ),
        count_if(is_in_order).alias("complete_in_order"),
        count_if(col("ts_actual").isNull()).alias("no_history"),
    )


def state_transitions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the frequency and elapsed minutes of each transition in the state history."""
    changes = with_preceding_and_partition_info(
        get_valid_changes(open_source(spark, source)).withColumnRenamed(
            "id_estado", "to_state"
        ),
        "id_servicio",
        ["ts", "to_state"],
        since=running_last("ts"),
        from_state=running_last("to_state"),
    )
    # Excludes each service's first row and any row that duplicates the previous one.
    is_transition = (col("since") != col("ts")) | (col("from_state") != col("to_state"))
    transitions = changes.filter(is_transition).withColumn(
        "minutes", minutes_between(col("since"), col("ts"))
    )
    per_service = transitions.groupBy(
        "_slice", "_at_cut", "id_servicio", "from_state", "to_state"
    ).agg(
        count("*").alias("steps"),
        count("minutes").alias("timed_steps"),
        F.sum("minutes").alias("minutes"),
        F.max("minutes").alias("longest"),
    )
    # Only services at a partition boundary can have the same transition in multiple partitions.
    is_at_boundary = col("_at_cut")
    transition_count = F.sum("steps")
    service_count = count_if(~is_at_boundary) + count_distinct(
        when(is_at_boundary, col("id_servicio"))
    )
    return per_service.groupBy("from_state", "to_state").agg(
        transition_count.alias("transitions"),
        service_count.alias("services"),
        (
            transition_count
            / F.sum(transition_count).over(Window.partitionBy("from_state"))
        ).alias("share"),
        try_divide(F.sum("minutes"), F.sum("timed_steps")).alias("mean_minutes"),
        F.max("longest").alias("max_minutes"),
    )
