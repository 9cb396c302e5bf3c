"""Approximate metrics for frequently refreshed dashboards. Only fixed-size sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    nullif,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    year,
    zeroifnull,
)

from starmart.operators.lookups import resolve_foreign_key
from starmart.operators.stacking import union_all
from starmart.plans.services import (
    get_loadable_requests,
    with_resolved_courier,
    with_site,
)
from starmart.reports.mart import MartLike, open_mart
from starmart.rules import DEFAULT_RULES, DURATIONS, UNKNOWN_ID, LoadRules
from starmart.sources.operational import Source, SourceLike, open_source
from starmart.sources.store import Store

MONTHLY_ACTIVITY = "monthly_activity"

# Source columns where a single hot key can account for a large share of the rows.
SKEW_PRONE_COLUMNS = {
    "estado_servicio": ["servicio_id"],
    "novedad": ["servicio_id"],
    "documento": ["servicio_id"],
    "servicio": ["usuario_id", "cliente_id", "mensajero_id"],
}

_SKETCH_COLUMNS = {
    "requesters": "id_usuario",
    "sites": "id_sede",
    "couriers": "id_mensajero",
}

# 2**15 HyperLogLog buckets take 16 KB and have a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15

# Pre-merge the scan tasks' sketches in this many salt buckets to avoid a single-task bottleneck.
_MERGE_SALT_BUCKETS = 512


def _month_label() -> Column:
    return format_string("%04d-%02d", "year", "month")


def approx_phase_percentiles(
    spark: SparkSession, data: MartLike, *, accuracy: int = 2000
) -> DataFrame:
    """Estimate the p50, p95 and p99 of each duration, per month and overall.

    The relative rank error is at most about ``1 / accuracy``.
    """
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(duration_col).alias("timed_services"),
            percentile_approx(duration_col, [0.5, 0.95, 0.99], accuracy).alias(
                "estimates"
            ),
        )
        for measure, duration_col in DURATIONS.items()
    ]
    durations = open_mart(spark, data).services("year", "month", *DURATIONS.values())
    by_period = durations.groupingSets([["year", "month"], []], "year", "month")
    period = when(col("year").isNull(), "all").otherwise(_month_label()).alias("period")
    period_stats = by_period.agg(array(*summaries).alias("all")).select(
        period, inline("all")
    )
    estimates = {
        name: col("estimates")[i] for i, name in enumerate(["p50", "p95", "p99"])
    }
    return (
        period_stats.filter(col("timed_services") > 0)
        .withColumns(estimates)
        .drop("estimates")
    )


def build_monthly_activity_sketches(
    source: Source, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Build monthly service counts and HLL sketches of known requesters, sites and couriers."""
    requests = get_loadable_requests(source, rules)
    requesters = source.table("usuario").select("id")
    services = with_resolved_courier(
        with_site(requests, source), source, usage=requests
    )
    services = resolve_foreign_key(
        services, "id_usuario", requesters, "id_servicio", usage=requests
    )
    sketches = [
        hll_sketch_agg(nullif(column, lit(UNKNOWN_ID)), _HLL_LG_CONFIG_K).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    ]
    by_month = services.groupBy(
        year("date").alias("year"), month("date").alias("month")
    )
    return by_month.agg(count("*").alias("services"), *sketches)


def _activity_merge_aggregates() -> list[Column]:
    return [
        zeroifnull(F.sum("services")).alias("services"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in _SKETCH_COLUMNS
        ),
    ]


def approx_active_counts(
    spark: SparkSession,
    source: SourceLike,
    target: str | None = None,
    *,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the ``monthly_activity`` table and estimate active counts per month, year and overall."""
    store = Store(spark, target)
    store.replace(
        MONTHLY_ACTIVITY,
        build_monthly_activity_sketches(open_source(spark, source), rules),
    )
    store.commit()
    periods = explode(array(_month_label(), col("year").cast("string"), lit("all")))
    sketches = store.read(MONTHLY_ACTIVITY).withColumn("period", periods)
    return sketches.groupBy("period").agg(*_activity_merge_aggregates())


def estimate_activity_for_months(
    spark: SparkSession, target: str, months: Sequence[str]
) -> DataFrame:
    """Merge the stored sketches for ``months`` (e.g. ``2024-03``) into one row of estimates."""
    sketches = Store(spark, target).read(MONTHLY_ACTIVITY)
    return sketches.filter(_month_label().isin(*months)).agg(
        *_activity_merge_aggregates()
    )


def approx_hot_keys(
    spark: SparkSession, source: SourceLike, *, share: float = 0.01
) -> DataFrame:
    """Find keys that account for at least ``share`` of a skew-prone column, in a single pass.

    The sketch tracks enough keys to keep its error below ``share / 4``. A threshold of
    ``0.75 * share`` therefore misses no hot key and reports none below ``share / 2``.
    """
    source = open_source(spark, source)
    top_k = lit(int(2 / share))
    max_items_tracked = lit(int(20 / share))

    def estimate_top_keys(table: str, column: str) -> DataFrame:
        keys = source.table(table).select(column).dropna()
        by_salt = keys.withColumn(
            "lane", spark_partition_id() % _MERGE_SALT_BUCKETS
        ).groupBy("lane")
        sketches = by_salt.agg(
            call_function(
                "approx_top_k_accumulate", col(column), max_items_tracked
            ).alias("sketch"),
            count("*").alias("rows"),
        )
        merged_sketch = call_function(
            "approx_top_k_combine", col("sketch"), max_items_tracked
        )
        return sketches.groupBy(lit(f"{table}.{column}").alias("source_column")).agg(
            call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
            F.sum("rows").alias("total_rows"),
        )

    top_keys = union_all(
        estimate_top_keys(table, column)
        for table, columns in SKEW_PRONE_COLUMNS.items()
        for column in columns
    )
    candidates = top_keys.select(
        "source_column", inline("top").alias("hot_id", "estimated_rows"), "total_rows"
    )
    return candidates.filter(col("estimated_rows") >= 0.75 * share * col("total_rows"))
