"""Test that the models beat simple baselines on held-out data and have no target leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from recadero import plain_sql
from recadero.models import churn, dispatch, fitting
from recadero.models.attribution import pickup_delay_attribution
from recadero.models.forecast import DEFAULT_FIRST_DAY, demand_forecast
from recadero.models.segments import CLUSTERS, PROFILE_FEATURES, client_usage_clusters
from recadero.sources import schemas
from recadero.sources.operational import open_sources
from recadero.sources.store import Store
from tests.support import (
    assert_same,
    get_data_folder,
    collect_rows,
    run_duckdb_sql,
    collect_sorted_rows,
    precompute_for_selected_tests,
    run_reference_sql,
)

MODELS = (
    dispatch.delivery_time_model,
    dispatch.incident_risk_model,
    demand_forecast,
    client_usage_clusters,
    churn.client_churn_model,
    pickup_delay_attribution,
)

REQUESTED_SERVICES_SQL = plain_sql.expand_dependencies(
    """-- uses: active_services, delivery_times
SELECT servicio_id, requested_at >= '2025-07-01' AS held_out, hours, had_incident AS affected
FROM active_services LEFT JOIN delivery_times USING (servicio_id) WHERE requested_at IS NOT NULL
"""
)


@pytest.fixture(scope="module")
def services(sample):
    return (
        run_duckdb_sql(sample, REQUESTED_SERVICES_SQL)
        .to_pandas()
        .set_index("servicio_id")
        .sort_index()
    )


def collect_by_service_id(scored_df):
    return scored_df.toArrow().to_pandas().set_index("servicio_id").sort_index()


def test_delivery_time_beats_median_baseline_and_saved_models_reproduce_scores(
    spark, sample, services, tmp_path
):
    scored = collect_by_service_id(
        dispatch.delivery_time_model(spark, sample, tmp_path)
    )
    held_out = services[services.held_out]
    assert scored.index.equals(held_out.index)
    np.testing.assert_allclose(scored.actual_hours, held_out.hours)

    def compute_log_mae(predicted):
        return (np.log1p(predicted) - np.log1p(scored.actual_hours)).abs().mean()

    assert compute_log_mae(scored.predicted_hours) <= 0.8 * compute_log_mae(
        services[~services.held_out].hours.median()
    )

    risks = collect_by_service_id(dispatch.incident_risk_model(spark, sample, tmp_path))
    rescored = collect_by_service_id(dispatch.score_services(spark, sample, tmp_path))
    np.testing.assert_allclose(rescored.predicted_hours, scored.predicted_hours)
    np.testing.assert_allclose(rescored.risk, risks.risk)


def test_incident_risk_meets_auc_threshold_without_target_leakage(
    spark, sample, services
):
    result_df = dispatch.incident_risk_model(spark, sample)
    scored = collect_by_service_id(result_df)
    assert scored.had_incident.equals(services[services.held_out].affected)
    risks = scored.risk.to_numpy()
    had_incident = scored.had_incident.to_numpy()
    assert (risks[had_incident, None] > risks[~had_incident]).mean() >= 0.6
    assert scored.risk.mean() == pytest.approx(scored.had_incident.mean(), abs=0.05)

    sources = open_sources(spark, sample)
    train_incidents_df = sources.incidents.join(result_df, "servicio_id", "left_anti")
    train_only_result_df = dispatch.incident_risk_model(
        spark, sources.with_tables({schemas.INCIDENTS: train_incidents_df})
    )
    np.testing.assert_allclose(
        collect_by_service_id(train_only_result_df).risk, scored.risk, atol=1e-6
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_recent_mean_baseline(spark, scale):
    folder = get_data_folder(scale)
    forecast = demand_forecast(spark, folder).toArrow().to_pandas()
    daily_demand = run_reference_sql(folder, "daily_demand_trend").to_pandas()
    history = daily_demand[daily_demand.day < DEFAULT_FIRST_DAY]
    cities = set(history.ciudad_id[history.requests > 0])
    merged = forecast.merge(daily_demand, on=["ciudad_id", "day"])
    assert len(forecast) == len(merged) == 92 * len(cities)
    assert (merged.actual_requests == merged.requests).all()

    totals = forecast.groupby("day").sum()
    recent_mean = history.groupby("day").requests.sum().tail(91).mean()
    mae = (totals.forecast_requests - totals.actual_requests).abs().mean()
    assert mae <= 0.9 * (recent_mean - totals.actual_requests).abs().mean()


def test_forecast_ignores_future_requests(spark, sample):
    sources = open_sources(spark, sample)
    past_events_df = sources.events.where(col("fecha") < DEFAULT_FIRST_DAY)
    full_forecast_df, past_only_forecast_df = (
        demand_forecast(spark, tables).drop("actual_requests")
        for tables in (sources, sources.with_tables({schemas.EVENTS: past_events_df}))
    )
    assert_same(full_forecast_df, past_only_forecast_df)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clusters_are_compact_and_centroids_are_saved(spark, scale, tmp_path):
    folder = get_data_folder(scale)
    assignments = client_usage_clusters(spark, folder, tmp_path).toArrow().to_pandas()
    profiles = run_reference_sql(folder, "usage_profiles").to_pandas()
    clients = assignments.merge(profiles, on=["cliente_id", "requests"])
    assert len(clients) == len(assignments) == len(profiles)

    points = clients[list(PROFILE_FEATURES)].to_numpy()
    centroids = clients.groupby("cluster")[list(PROFILE_FEATURES)].mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assigned_centroid_distances = distances[clients.index, clients.cluster]
    np.testing.assert_allclose(clients.distance, assigned_centroid_distances, atol=1e-9)
    assert (distances.argmin(axis=1) == clients.cluster).mean() >= 0.98
    assert (clients.distance**2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()

    saved_clusters = (
        Store(spark, tmp_path).read(CLUSTERS).orderBy("cluster").toArrow().to_pandas()
    )
    assert list(saved_clusters.clients) == list(clients.groupby("cluster").size())
    np.testing.assert_allclose(saved_clusters.iloc[:, 2:], centroids, atol=1e-9)


@pytest.fixture(scope="module")
def figures(request, spark, messy, golden, empty):
    """Precompute the last output column (predictions or distances) for each test case."""
    folders = {"messy": messy, "golden": golden, "empty": empty}

    def run_model(model, tables="golden", **options):
        return model(spark, folders[tables], **options).toArrow().columns[-1].to_numpy()

    yield from precompute_for_selected_tests(request, run_model)


@pytest.mark.parametrize("model", MODELS)
@pytest.mark.parametrize("tables", ["messy", "golden", "empty"])
def test_outputs_are_finite_on_messy_small_or_empty_input(
    request, figures, model, tables
):
    outputs = figures[request.node.name].result()
    assert np.isfinite(outputs).all() and (outputs >= 0).all()
    assert len(outputs) > 0 or tables != "messy"


@pytest.mark.parametrize("model", MODELS[:2])
@pytest.mark.parametrize("cutoff", [date(2000, 1, 1)])
def test_empty_training_set_returns_no_rows(request, figures, model, cutoff):
    assert len(figures[request.node.name].result()) == 0


@pytest.mark.parametrize("model", MODELS[:2])
@pytest.mark.parametrize("cutoff", [date(2024, 2, 1)])
def test_minimal_training_set_scores_held_out_services(request, figures, model, cutoff):
    predictions = figures[request.node.name].result()
    assert len(predictions) == 2 and np.isfinite(predictions).all()


def test_fit_logs_non_convergence_at_iteration_limit(spark, messy, monkeypatch, caplog):
    monkeypatch.setattr(fitting, "ITERATION_LIMIT", 2)
    dispatch.incident_risk_model(spark, messy)
    assert "incident_risk_model has not converged after 2 iterations" in caplog.messages


@pytest.mark.parametrize("session, tables", [("spark", "sample"), ("large", "messy")])
def test_delay_factors_solve_ridge_normal_equations(request, session, tables):
    session, folder = map(request.getfixturevalue, (session, tables))
    delays = run_reference_sql(folder, "pickup_excesses").to_pandas()
    encoded = pd.get_dummies(
        delays, ["courier", "client"], columns=["mensajero_id", "cliente_id"]
    )
    feature_names = encoded.columns[1:]
    design_matrix = encoded.to_numpy(float)[:, 1:]
    coefficients = np.linalg.solve(
        design_matrix.T @ design_matrix + 5 * np.eye(len(feature_names)),
        design_matrix.T @ delays.excess,
    )
    actual = {
        f"{entity_type}_{entity_id}": metrics
        for entity_type, entity_id, *metrics in collect_rows(
            pickup_delay_attribution(session, folder)
        )
    }
    assert sorted(actual) == sorted(feature_names)
    expected = np.stack([design_matrix.sum(axis=0), np.exp(coefficients)], axis=1)
    np.testing.assert_allclose(
        [actual[name] for name in feature_names], expected, rtol=1e-8
    )


def test_churn_risk_is_accurate_and_ignores_activity_after_cutoff(spark, tmp_path):
    folder = get_data_folder("sf0.1")
    result_df = churn.client_churn_model(spark, folder, tmp_path)
    assert_same(result_df.drop("risk"), run_reference_sql(folder, "client_lapses"))
    risks, churned = map(
        np.array, zip(*collect_rows(result_df.select("risk", "lapsed")))
    )
    assert (risks[churned, None] > risks[~churned]).mean() >= 0.8
    assert ((risks - churned) ** 2).mean() <= 0.75 * churned.var()
    assert_same(churn.score_clients(spark, folder, tmp_path), result_df.drop("lapsed"))

    sources = open_sources(spark, folder)
    pre_cutoff_tables = {
        schemas.EVENTS: sources.events.where(col("fecha") < churn.DEFAULT_CUTOFF),
        schemas.INCIDENTS: sources.incidents.where(
            col("fecha_novedad") < churn.DEFAULT_CUTOFF
        ),
    }
    pre_cutoff_result_df = churn.client_churn_model(
        spark, sources.with_tables(pre_cutoff_tables)
    )
    risks_by_run = (
        collect_sorted_rows(df.select("cliente_id", "risk"))
        for df in (pre_cutoff_result_df, result_df)
    )
    np.testing.assert_allclose(*risks_by_run, atol=1e-6)
