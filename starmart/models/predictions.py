"""Predictions for new services, using the features available at request time.

Site, client and courier ids have too high a cardinality for one-hot encoding. They are target
encoded instead, which keeps the regression's feature vector small and fixed in size.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    lit,
    log1p,
    pmod,
    stddev_pop,
    weekday,
    when,
    zeroifnull,
)

from starmart.operators.lookups import lookup
from starmart.plans import services
from starmart.plans.calendar import in_calendar
from starmart.plans.incidents import get_valid_reports
from starmart.plans.lifecycle import nullify_outliers
from starmart.rules import DEFAULT_RULES, DURATIONS, UNKNOWN_ID, LoadRules
from starmart.sources.operational import Source, SourceLike, open_source
from starmart.sources.scratch import checkpoint, materialize_to_parquet

_TARGET_ENCODED_COLUMNS = ("id_sede", "id_cliente", "id_mensajero")
_CATEGORICAL_COLUMNS = ("hora", "weekday", "id_ciudad", "id_tipo_vehiculo")
_REQUEST_COLUMNS = (
    "id_servicio",
    "date",
    *_TARGET_ENCODED_COLUMNS,
    *_CATEGORICAL_COLUMNS,
)
_NUM_HASH_FEATURES = 512
_NUM_FOLDS = 4
_RIDGE_PENALTY = 0.05

# Pseudocount of services that shrinks each target encoding towards the global mean.
_PRIOR_SERVICES = 20


def predict_delivery_time(
    spark: SparkSession,
    source: SourceLike,
    *,
    cutoff: date = date(2025, 1, 1),
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Return actual and predicted total minutes for services on or after ``cutoff``.

    The model is trained on earlier services. It fits log minutes so that a few day-long services
    do not inflate every prediction. Predictions are null only if there is no training data.
    """
    source = open_source(spark, source)
    actual_minutes = col("actual_minutes")
    durations = services.with_milestones(_build_request_features(source, rules), source)
    df = services.with_package_count(nullify_outliers(durations, rules), source).select(
        *_REQUEST_COLUMNS,
        col(DURATIONS["total"]).alias("actual_minutes"),
        log1p("cantidad_paquetes").alias("load"),
    )
    predictions = _fit_and_predict(
        df, log1p(actual_minutes), "gaussian", cutoff, numbers=["load"]
    )
    minutes = expm1("prediction")
    max_minutes = rules.cap("total")
    clipped_minutes = (
        when(minutes < 0, 0).when(minutes > max_minutes, max_minutes).otherwise(minutes)
    )
    return predictions.select(
        "id_servicio", actual_minutes, clipped_minutes.alias("predicted_minutes")
    )


def predict_incident_risk(
    spark: SparkSession,
    source: SourceLike,
    *,
    cutoff: date = date(2025, 1, 1),
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the incident outcome and predicted probability for services on or after ``cutoff``.

    The model is trained on earlier services. The risk is null only if there is no training data.
    """
    source = open_source(spark, source)
    had_incident = col("had_incident")
    reports = get_valid_reports(source.table("novedad"), rules.incident_zone).filter(
        in_calendar(rules)
    )
    incident_flags = (
        reports.select("id_servicio").distinct().withColumn("had_incident", lit(True))
    )
    df = _build_request_features(source, rules).select(*_REQUEST_COLUMNS)
    df = df.join(incident_flags, "id_servicio", "left").fillna({"had_incident": False})
    predictions = _fit_and_predict(df, had_incident.cast("double"), "binomial", cutoff)
    return predictions.select(
        "id_servicio", had_incident, col("prediction").alias("risk")
    )


def _build_request_features(source: Source, rules: LoadRules) -> DataFrame:
    requests = services.with_site(services.get_loadable_requests(source, rules), source)
    return requests.fillna({"id_mensajero": UNKNOWN_ID}).withColumn(
        "weekday", weekday("date")
    )


def _fit_and_predict(
    df: DataFrame, label: Column, family: str, cutoff: date, numbers: Sequence[str] = ()
) -> DataFrame:
    """Fit a GLM on rows before ``cutoff`` and return the remaining rows with a ``prediction``.

    Rows on or after ``cutoff`` are never labelled, which prevents target leakage into the features.
    """
    is_training = col("date") < cutoff
    df = materialize_to_parquet(df.withColumn("label", when(is_training, label)))
    label_count, mean, stddev = df.agg(
        count("label"), avg("label"), stddev_pop("label")
    ).first()
    if not stddev:
        return df.filter(~is_training).withColumn(
            "prediction", lit(mean).cast("double")
        )

    encoded_df = _with_target_encoding(df, (col("label") - mean) / stddev)
    categorical_columns = list(_CATEGORICAL_COLUMNS)
    encoded_columns = [f"record_{column}" for column in _TARGET_ENCODED_COLUMNS]
    hasher = FeatureHasher(
        inputCols=categorical_columns,
        categoricalCols=categorical_columns,
        numFeatures=_NUM_HASH_FEATURES,
        outputCol="slots",
    )
    assembler = VectorAssembler(
        inputCols=["slots", *encoded_columns, *numbers], outputCol="features"
    )
    features_df = assembler.transform(hasher.transform(encoded_df))
    features_df = checkpoint(features_df.select(*df.columns, "features"))
    estimator = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, tol=1e-3
    )
    return estimator.fit(features_df.dropna(subset="label")).transform(
        features_df.filter(~is_training)
    )


def _with_target_encoding(df: DataFrame, target: Column) -> DataFrame:
    """Add each category's mean ``target``, shrunk towards 0. Unseen categories are encoded as 0.

    Labelled rows use out-of-fold means. Otherwise a row's own label would leak into its features,
    and the regression would overfit to the encodings of rare categories.
    """
    fold = when(
        target.isNotNull(), pmod(F.hash("id_servicio"), lit(_NUM_FOLDS))
    ).otherwise(_NUM_FOLDS)
    df = df.withColumns({"score": target, "fold": fold})
    train_df = df.dropna(subset="score")
    unpivoted = train_df.unpivot(
        ["score", "fold"], list(_TARGET_ENCODED_COLUMNS), "kind", "member"
    )
    out_of_fold_targets = [
        when(col("fold") != fold_id, col("score")) for fold_id in range(_NUM_FOLDS + 1)
    ]
    smoothed_means = array(
        *(
            F.sum(values) / (count(values) + _PRIOR_SERVICES)
            for values in out_of_fold_targets
        )
    )
    encodings = materialize_to_parquet(
        unpivoted.groupBy("kind", "member").agg(smoothed_means.alias("means"))
    )
    encoded_df = df
    for column in _TARGET_ENCODED_COLUMNS:
        column_encodings = encodings.filter(col("kind") == column).select(
            col("member").alias(column), "means"
        )
        encoded_value = zeroifnull(col("means")[col("fold")])
        encoded_df = lookup(
            encoded_df, column_encodings, column, "id_servicio", usage=df
        )
        encoded_df = encoded_df.withColumn(f"record_{column}", encoded_value).drop(
            "means"
        )
    return encoded_df
