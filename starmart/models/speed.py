"""Courier speed adjusted for the difficulty of the sites each courier serves.

Log delivery time is modelled as a courier effect plus a site effect, both shrunk towards zero. The
effects are fitted by alternating least squares until convergence and are kept in DataFrames
throughout.
"""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_prepend, col, count, lit, ln, struct

from starmart.operators.lookups import lookup
from starmart.operators.stacking import union_all
from starmart.reports.mart import Mart, MartLike, open_mart
from starmart.rules import DURATIONS, UNKNOWN_ID
from starmart.sources.scratch import materialize_to_parquet

# Number of recent iterations used for Anderson acceleration.
_ANDERSON_MEMORY = 5


def courier_adjusted_speed(
    spark: SparkSession,
    data: MartLike,
    *,
    shrinkage: float = 20,
    tolerance: float = 0.002
) -> DataFrame:
    """Estimate each courier's and site's ``effect`` on log delivery time; positive is slower.

    Args:
        shrinkage: Regularization strength, as a pseudo-count of average services per member.
        tolerance: Convergence threshold on the largest change in an effect after refitting.
    """
    pairs = _centred_pairs(open_mart(spark, data))

    def fit_effects(
        group_key: str, fixed_key: str, fixed_effects: DataFrame
    ) -> DataFrame:
        residual_sum = F.sum(col("total") - col("n") * col("effect"))
        joined = lookup(
            pairs,
            fixed_effects.select(fixed_key, "effect"),
            fixed_key,
            spread_by=group_key,
        )
        return joined.groupBy(group_key).agg(
            F.sum("n").alias("services"),
            (residual_sum / (F.sum("n") + shrinkage)).alias("effect"),
        )

    # Initialize each courier's effect to half of the delay observed in their services.
    couriers = materialize_to_parquet(
        pairs.groupBy("courier").agg(
            F.sum("n").alias("services"),
            (F.sum("total") / (F.sum("n") + shrinkage) / 2).alias("effect"),
            array()
            .cast("array<struct<fitted: double, moved: double>>")
            .alias("passes"),
        )
    )
    for iteration in itertools.count(1):
        sites = materialize_to_parquet(fit_effects("site", "courier", couriers))
        fitted = fit_effects("courier", "site", sites).select(
            "courier", col("effect").alias("fitted")
        )
        latest = struct("fitted", (col("fitted") - col("effect")).alias("moved"))
        history = F.slice(array_prepend("passes", latest), 1, _ANDERSON_MEMORY)
        couriers = couriers.join(fitted, "courier").withColumn("passes", history)
        couriers = materialize_to_parquet(couriers.drop("fitted"))
        max_delta, next_estimate = _anderson_extrapolate(
            couriers, min(iteration, _ANDERSON_MEMORY), shrinkage
        )
        if max_delta <= tolerance:
            break
        couriers = couriers.withColumn("effect", next_estimate)

    return union_all(
        members.select(
            lit(kind).alias("member_kind"),
            col(kind).alias("member_id"),
            "services",
            "effect",
        )
        for kind, members in (("courier", couriers), ("site", sites))
    )


def _centred_pairs(mart: Mart) -> DataFrame:
    """Return delivery count ``n`` and ``total`` mean-centred log minutes per courier and site."""
    deliveries = mart.services("id_mensajero", "id_sede", DURATIONS["entrega"])
    deliveries = deliveries.toDF("courier", "site", "minutes").filter(
        (col("minutes") > 0)
        & (col("courier") != UNKNOWN_ID)
        & (col("site") != UNKNOWN_ID)
    )
    pairs = materialize_to_parquet(
        deliveries.groupBy("courier", "site").agg(
            count("*").alias("n"), F.sum(ln("minutes")).alias("total")
        )
    )
    mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    return pairs.withColumn("total", col("total") - col("n") * mean)


def _anderson_extrapolate(
    couriers: DataFrame, depth: int, shrinkage: float
) -> tuple[float, Column]:
    """Return the last iteration's largest absolute change and the next estimate of the effects.

    Anderson acceleration combines recent iterates so as to minimize their combined residual. Plain
    alternation needs about three times as many iterations, because a city-wide delay shifts only
    slowly from the courier effects to the site effects.
    """
    history = [col("passes")[lag] for lag in range(depth)]
    weight = col("services") + shrinkage
    inner_products = [
        F.sum(weight * a["moved"] * b["moved"]) for a in history for b in history
    ]
    max_delta, *gram_entries = couriers.agg(
        F.max(F.abs(history[0]["moved"])), *inner_products
    ).first()
    if not max_delta:
        return 0.0, col("effect")
    gram = np.reshape(gram_entries, (depth, depth))
    coeffs = np.linalg.solve(gram + 1e-10 * np.diag(gram.diagonal()), np.ones(depth))
    terms = [
        float(coeff) * iterate["fitted"]
        for coeff, iterate in zip(coeffs / coeffs.sum(), history)
    ]
    return max_delta, sum(terms)
