"""Contextual outlier detection for phase durations that fall within the fixed caps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    var_pop,
    when,
    zeroifnull,
)

from starmart.operators.lookups import broadcast_if_small, resolve_foreign_key
from starmart.plans.lifecycle import nullify_outliers, unpivot_durations
from starmart.plans.services import get_loadable_requests, with_milestones, with_site
from starmart.rules import DEFAULT_RULES, DURATIONS, PHASES, LoadRules
from starmart.sources.operational import SourceLike, open_source
from starmart.sources.scratch import checkpoint

_CONTEXT_COLUMNS = ("id_ciudad", "hora", "id_tipo_vehiculo")

# Pseudocount of services that shrinks rare contexts towards the pooled baseline.
_PRIOR_SERVICES = 20

# Minimum standard deviation of log minutes (about 5%), so tiny deviations in low-variance data
# are not flagged.
_MIN_SPREAD = 0.05


def unusual_services(
    spark: SparkSession,
    source: SourceLike,
    *,
    threshold: float = 4.0,
    rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per service and phase that is an outlier for its city, hour and vehicle type.

    ``score`` is the z-score of log minutes relative to ``typical_minutes``: positive when slower,
    negative when faster. A phase is returned if its absolute score exceeds ``threshold``.
    """
    source = open_source(spark, source)
    services = with_site(get_loadable_requests(source, rules), source)
    # Pool orphan ids so that context cardinality is bounded by the city and vehicle type catalogs.
    for column, catalog in (
        ("id_ciudad", "ciudad"),
        ("id_tipo_vehiculo", "tipo_vehiculo"),
    ):
        catalog_df = source.catalog(catalog)
        services = resolve_foreign_key(
            services, column, catalog_df.select(catalog_df.columns[0])
        )
    services = nullify_outliers(with_milestones(services, source), rules)
    services = checkpoint(
        services.select("id_servicio", "date", *_CONTEXT_COLUMNS, *DURATIONS.values())
    )

    phases = unpivot_durations(services, "id_servicio", "date", *_CONTEXT_COLUMNS)
    phases = phases.withColumnsRenamed({"measure": "phase", "value": "minutes"})
    phases = (
        phases.filter(col("phase").isin(*PHASES))
        .dropna()
        .withColumn("y", log1p("minutes"))
    )
    z_score = (col("y") - col("typical")) / col("spread")
    return (
        phases.join(
            broadcast_if_small(_compute_baselines(phases)), ["phase", *_CONTEXT_COLUMNS]
        )
        .filter(F.abs(z_score) > threshold)
        .select(
            "id_servicio",
            "date",
            *_CONTEXT_COLUMNS,
            "phase",
            "minutes",
            expm1("typical").alias("typical_minutes"),
            z_score.alias("score"),
        )
    )


def _compute_baselines(phases: DataFrame) -> DataFrame:
    """Estimate the ``typical`` log minutes per phase and context, and their ``spread`` per phase.

    Values beyond the phase's outer Tukey fences are excluded so outliers do not bias the baseline.
    """
    quartiles = phases.groupBy("phase").agg(
        percentile_approx("y", [0.25, 0.75], 1000).alias("q")
    )
    q1, q3 = col("q")[0], col("q")[1]
    fence_margin = 3 * (q3 - q1)
    inliers = when(col("y").between(q1 - fence_margin, q3 + fence_margin), col("y"))
    stats = (
        phases.join(broadcast(quartiles), "phase")
        .groupBy("phase", *_CONTEXT_COLUMNS)
        .agg(
            count(inliers).alias("n"),
            avg(inliers).alias("mean"),
            var_pop(inliers).alias("variance"),
        )
    )

    n = col("n")
    residual = col("mean") - col("typical")
    phase_window = Window.partitionBy("phase")
    stats = stats.withColumn(
        "typical",
        F.sum(n * col("mean")).over(phase_window) / F.sum(n).over(phase_window),
    )
    for group_columns in [*zip(_CONTEXT_COLUMNS), _CONTEXT_COLUMNS]:
        group_window = Window.partitionBy("phase", *group_columns)
        effect = F.sum(n * residual).over(group_window) / (
            F.sum(n).over(group_window) + _PRIOR_SERVICES
        )
        stats = stats.withColumn("typical", col("typical") + zeroifnull(effect))
    variance = F.sum(n * (col("variance") + residual**2)).over(phase_window) / F.sum(
        n
    ).over(phase_window)
    stddev = greatest(sqrt(variance), lit(_MIN_SPREAD))
    return stats.select("phase", *_CONTEXT_COLUMNS, "typical", stddev.alias("spread"))
