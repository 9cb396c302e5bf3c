"""Test models against baselines on holdout data, and check for data leakage and edge cases."""

import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from starmart.models.descriptions import classify_incident_text, incident_text_themes
from starmart.models.forecast import forecast_daily_demand
from starmart.models.groups import duplicate_client_groups
from starmart.models.outliers import unusual_services
from starmart.models.predictions import predict_delivery_time, predict_incident_risk
from starmart.models.segments import segment_sites
from starmart.models.speed import courier_adjusted_speed
from starmart.sources.operational import ParquetSource
from tests.comparing import assert_same_rows, run_star_schema_sql, collect_sorted_tuples
from tests.samples import time_at, make_state_change, make_incident, make_service

NEXT_YEAR = datetime(2025, 3, 4, 12)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize(
    "model",
    [
        classify_incident_text,
        courier_adjusted_speed,
        forecast_daily_demand,
        incident_text_themes,
        predict_delivery_time,
        predict_incident_risk,
        segment_sites,
        unusual_services,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, model):
    assert model(spark, empty).collect() == []


def test_delivery_time_model_beats_median_baseline(spark, sample):
    predictions = table(predict_delivery_time(spark, sample))
    services = run_star_schema_sql(
        sample, "SELECT id_servicio, year, tiempo_total_minutos FROM services"
    )
    assert sorted(predictions.id_servicio) == sorted(
        services.query("year == 2025").id_servicio
    )
    assert predictions.predicted_minutes.between(0, 4320).all()
    median = services.query("year < 2025").tiempo_total_minutos.median()
    mae = (predictions.actual_minutes - predictions.predicted_minutes).abs().mean()
    assert mae <= 0.92 * (predictions.actual_minutes - median).abs().mean()


def test_incident_risk_meets_auc_threshold_and_is_calibrated(spark, sample):
    predictions = table(predict_incident_risk(spark, sample))
    positive_scores, negative_scores = (
        predictions.risk[predictions.had_incident == label].to_numpy()
        for label in (True, False)
    )
    assert predictions.risk.between(0, 1).all()
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.63
    assert predictions.risk.mean() == pytest.approx(
        predictions.had_incident.mean(), abs=0.03
    )


@pytest.mark.parametrize(
    ("model", "outcomes"),
    [(predict_delivery_time, "estado_servicio"), (predict_incident_risk, "novedad")],
)
def test_predictions_have_no_target_leakage(spark, awkward, model, outcomes):
    source = ParquetSource(spark, awkward)
    holdout_df = source.table("servicio").where("year(fecha_solicitud) = 2025")
    holdout_df = holdout_df.select(col("id").alias("servicio_id"))
    past_outcomes_df = source.table(outcomes).join(
        holdout_df, "servicio_id", "left_anti"
    )
    filtered_source = source.replacing(**{outcomes: past_outcomes_df})
    full_result_df = model(spark, source)
    filtered_result_df = model(spark, filtered_source)
    assert full_result_df.where(full_result_df[2].isNull()).isEmpty()
    assert_same_rows(
        full_result_df.drop(full_result_df.columns[1]),
        filtered_result_df.drop(full_result_df.columns[1]),
    )


def test_predictions_are_null_without_training_data(spark, make_source):
    source = make_source(
        servicio=[make_service(1, NEXT_YEAR)], novedad=[make_incident(1, 1, NEXT_YEAR)]
    )
    assert collect_sorted_tuples(predict_delivery_time(spark, source)) == [
        (1, None, None)
    ]
    assert collect_sorted_tuples(predict_incident_risk(spark, source)) == [
        (1, True, None)
    ]
    assert collect_sorted_tuples(classify_incident_text(spark, source)) == [
        (1, -1, None)
    ]


def test_forecast_beats_mean_baseline_without_data_leakage(spark, large):
    forecast_df = forecast_daily_demand(spark, large)
    city_means = run_star_schema_sql(
        large,
        """SELECT id_ciudad, count(*) / 1004 AS usual
        FROM services WHERE date < '2025-10-01' GROUP BY id_ciudad""",
    )
    predictions = table(forecast_df).merge(city_means)
    assert len(predictions) == 92 * len(city_means)
    assert (predictions.forecast >= 0).all()
    forecast_mse, baseline_mse = (
        ((predictions.actual - predictions[column]) ** 2).mean()
        for column in ("forecast", "usual")
    )
    assert forecast_mse <= 0.6 * baseline_mse

    source = ParquetSource(spark, large)
    train_df = source.table("servicio").where(
        col("fecha_solicitud") < date(2025, 10, 1)
    )
    train_only_forecast_df = forecast_daily_demand(
        spark, source.replacing(servicio=train_df)
    )
    assert_same_rows(forecast_df.drop("actual"), train_only_forecast_df.drop("actual"))


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_courier_and_site_effects_match_regularized_mean_residuals(
    spark, request, data
):
    source_dir = request.getfixturevalue(data)
    effects = table(courier_adjusted_speed(spark, source_dir)).set_index(
        ["member_kind", "member_id"]
    )
    deliveries = run_star_schema_sql(
        source_dir,
        """SELECT id_mensajero AS courier, id_sede AS site, ln(tiempo_fase_entrega) AS y
        FROM services WHERE tiempo_fase_entrega > 0 AND -1 NOT IN (id_mensajero, id_sede)""",
    )
    for factor, other_factor in (("courier", "site"), ("site", "courier")):
        residuals = (
            deliveries.y
            - deliveries.y.mean()
            - deliveries[other_factor].map(effects.effect[other_factor])
        )
        groups = residuals.groupby(deliveries[factor])
        actual = effects.loc[factor].sort_index()
        assert actual.services.to_dict() == groups.size().to_dict()
        np.testing.assert_allclose(
            actual.effect, groups.sum() / (groups.size() + 20), atol=0.002
        )


def test_duplicate_clients_match_transitively_by_name_or_tax_id(spark, make_source):
    # The companies and tax IDs are synthetic.
    records = [
        (" Uno", "12.345-6"),
        ("UNO", "77"),
        ("Dos", "0077.0"),
        ("nan", "0"),
        ("NaN", "x"),
    ]
    clients = [
        {"cliente_id": client_id, "nombre": name, "nit_cliente": tax_id}
        for client_id, (name, tax_id) in enumerate(
            [*records, ("Tres", "NIT 12345")], start=1
        )
    ]
    groups_df = duplicate_client_groups(spark, make_source(cliente=clients))
    assert collect_sorted_tuples(groups_df) == [
        (1, 1, 4),
        (2, 1, 4),
        (3, 1, 4),
        (4, 4, 1),
        (5, 5, 1),
        (6, 1, 4),
    ]


def test_incident_classifier_meets_accuracy_threshold(spark, sample):
    labeled = table(classify_incident_text(spark, sample)).query("actual_type != -1")
    assert (labeled.actual_type == labeled.predicted_type).mean() >= 0.65


def test_incident_classifier_uses_full_text_and_ignores_case(spark, make_source):
    # The incident reports are synthetic.
    training_examples = [
        (5, "llanta pinchada"),
        (2**40, "lluvia fuerte"),
        (2**40, "mucha lluvia"),
    ]
    unlabeled_texts = [
        "LLANTA",
        "bla " * 5000 + "llanta",
        "Lluvia",
        None,
        "",
        "nunca visto",
    ]
    reports = [
        {"tipo_novedad_id": type_id, "descripcion": text}
        for type_id, text in training_examples
    ]
    reports += [{"descripcion": text} for text in unlabeled_texts]
    source = make_source(
        novedad=[
            make_incident(incident_id, 1, **report)
            for incident_id, report in enumerate(reports, 1)
        ],
        tipo_novedad=[{"id": 5}, {"id": 2**40}],
    )
    predicted_types = [
        row[2] for row in collect_sorted_tuples(classify_incident_text(spark, source))
    ]
    assert predicted_types[:5] == [5, 5, 2**40, 2**40, 2**40]
    assert predicted_types[5] in (5, 2**40)


def test_segments_explain_most_of_the_variance(spark, sample):
    segments = table(segment_sites(spark, sample)).set_index("id_sede").sort_index()
    bands_sql = "SELECT id_sede, hora // 2 AS band FROM services WHERE id_sede > 0"
    requests = run_star_schema_sql(sample, bands_sql)
    counts = pd.crosstab(requests.id_sede, requests.band).loc[
        lambda pdf: pdf.sum(axis=1) >= 20
    ]
    shares = counts.div(counts.sum(axis=1), axis=0)
    assert segments.services.to_dict() == counts.sum(axis=1).to_dict()
    assert list(segments.segment.unique()) == [1, 2, 3, 4]
    centroid_offsets = shares - shares.groupby(segments.segment).transform("mean")
    np.testing.assert_allclose(
        segments.distance, np.linalg.norm(centroid_offsets, axis=1)
    )
    assert (segments.distance**2).sum() <= 0.4 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


def test_duration_outliers_are_detected_per_city(spark, make_source):
    rng = random.Random(0)
    deliveries = [
        (city, typical_minutes * rng.uniform(0.9, 1.1))
        for city, typical_minutes in [(1, 10), (2, 60)] * 300
    ]
    deliveries += [(1, 60), (2, 10)]
    source = make_source(
        servicio=[
            make_service(n, usuario_id=city)
            for n, (city, _) in enumerate(deliveries, 1)
        ],
        estado_servicio=[
            make_state_change(n, state, time_at(offset))
            for n, (_, minutes) in enumerate(deliveries, 1)
            for state, offset in ((4, 0), (5, minutes))
        ],
        usuario=[{"id": n, "sede_id": n} for n in (1, 2)],
        sede=[{"sede_id": n, "ciudad_id": n} for n in (1, 2)],
        ciudad=[{"ciudad_id": n} for n in (1, 2)],
    )
    outliers_df = unusual_services(spark, source).withColumn("slow", col("score") > 0)
    assert collect_sorted_tuples(
        outliers_df, "id_servicio", "phase", "slow", "typical_minutes"
    ) == [
        (601, "entrega", True, pytest.approx(10, rel=0.05)),
        (602, "entrega", False, pytest.approx(60, rel=0.05)),
    ]


def test_themes_flag_missing_incident_type_and_ignore_filler_text(spark, make_source):
    # The incident reports are synthetic.
    reports = [(1, "La llanta está pinchada, sigo aquí")] * 40
    reports += [
        (2, "Hay un PERRO bravo; sigo aquí"),
        (None, "otra vez el perro bravo ladra"),
    ] * 4
    reports += [(2, "asdf"), (None, "ok"), (2, "ok, asdf")] * 6
    repeated_incidents = [
        make_incident(100 + n, 1, descripcion="botón de prueba") for n in range(50)
    ]
    source = make_source(
        novedad=repeated_incidents
        + [
            make_incident(n, n, tipo_novedad_id=type_id, descripcion=text)
            for n, (type_id, text) in enumerate(reports, 1)
        ],
        tipo_novedad=[
            {"id": 1, "nombre": "Avería"},
            {"id": 2, "nombre": " Otro motivo"},
        ],
    )
    themes_df = incident_text_themes(spark, source)
    assert collect_sorted_tuples(
        themes_df, "theme", "mentions", "closest_type", "lacks_type"
    ) == [
        ("llanta pinchada", 40, 1, False),
        ("perro bravo", 8, None, True),
    ]
