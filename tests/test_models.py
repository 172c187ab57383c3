"""Test the models against simple baselines on held-out data, and on degenerate input."""

from __future__ import annotations

import json
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests.compare import collect_by_key, collect_sorted_rows, run_sql
from tests.records import (
    DataSet,
    at,
    case,
    to_iso,
    make_generic_alert,
    system,
    make_audit_trail,
)
from tests.samples import CLOSED, OPENED
from watchfloor.models import false_positives
from watchfloor.models.host_clusters import SHARE_COLUMNS
from watchfloor.queries import models, sql, tables

CUTOFF = at("2024-10-01")


def load_pandas_df(name, data_dir):
    columns, rows = run_sql(sql.statement(name), data_dir)
    return pd.DataFrame(rows, columns=columns)


def area_under_roc(scores, is_positive):
    ranks = scores.rank()
    num_positives = is_positive.sum()
    return (ranks[is_positive].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~is_positive).sum()
    )


def test_false_positive_model_beats_per_detection_baseline(spark, sample_dir, tmp_path):
    predictions = models.predict_false_positives(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    alerts = load_pandas_df("stg_alerts", sample_dir)
    assert sorted(predictions.source_alert_id) == sorted(
        alerts.source_alert_id[alerts.event_at >= CUTOFF]
    )
    assert predictions.false_positive_probability.between(0, 1).all()

    alerts = alerts[alerts.resolution != "undetermined"].assign(
        is_false=lambda df: df.resolution == "false_positive",
        detection=lambda df: df.source_product + ":" + df.detection_name,
    )
    training = alerts[alerts.event_at < CUTOFF]
    held_out = alerts.merge(predictions)
    baseline = held_out.detection.map(training.groupby("detection").is_false.mean())
    auc = area_under_roc(held_out.false_positive_probability, held_out.is_false)
    assert auc > area_under_roc(
        baseline.fillna(training.is_false.mean()), held_out.is_false
    )
    saved_metrics = json.loads(
        (tmp_path / "false_positive_model" / "quality.json").read_text()
    )
    assert saved_metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)

    reloaded_model = PipelineModel.load(f"{tmp_path}/false_positive_model")
    reloaded_predictions = false_positives.score(
        reloaded_model, tables.stg_alerts(spark, sample_dir)
    ).toPandas()
    assert len(predictions.merge(reloaded_predictions)) == len(predictions)


def test_model_can_score_immediately_after_training(spark, worked_dir):
    alerts_df = tables.stg_alerts(spark, worked_dir)
    predictions_df = false_positives.score(false_positives.train(alerts_df), alerts_df)
    assert false_positives.area_under_roc(predictions_df) == 1


def test_post_cutoff_labels_do_not_leak_into_scores(spark, write):
    def predict_scores(held_out_verdict):
        verdicts = ["false_positive"] * 5 + ["true_positive"]
        training_alerts = [
            make_generic_alert(f"old{n}", "2024-05-01", verdict=verdict)
            for n, verdict in enumerate(verdicts)
        ]
        held_out_alerts = [
            make_generic_alert("known", CUTOFF, verdict=held_out_verdict),
            make_generic_alert(
                "unseen",
                CUTOFF,
                None,
                name=None,
                product="X",
                tenant="z",
                verdict=held_out_verdict,
            ),
        ]
        predictions_df = models.predict_false_positives(
            spark, write(DataSet(training_alerts + held_out_alerts))
        )
        return collect_by_key(
            predictions_df, "source_alert_id", "false_positive_probability"
        )

    scores = predict_scores("true_positive")
    assert scores["known"] > 0.5 and 0 < scores["unseen"] < 1
    assert predict_scores("false_positive") == pytest.approx(scores)


def test_resolution_time_model_beats_per_severity_mean(spark, sample_dir):
    predictions = models.predict_resolution_time(spark, sample_dir).toPandas()
    incidents = load_pandas_df("fact_incidents", sample_dir)
    post_cutoff_incidents = incidents[incidents.opened_at >= CUTOFF]
    assert (
        len(post_cutoff_incidents.merge(predictions))
        == len(post_cutoff_incidents)
        == len(predictions)
    )

    resolved = incidents[incidents.mttr_minutes > 0].assign(
        log=lambda df: np.log(df.mttr_minutes)
    )
    training = resolved[resolved.closed_at < CUTOFF]
    held_out = resolved.merge(predictions)
    baseline = held_out.severity.map(training.groupby("severity").log.mean())
    log_mae = (np.log(held_out.predicted_minutes) - held_out.log).abs().mean()
    assert log_mae < (baseline - held_out.log).abs().mean()


@pytest.mark.parametrize("closed_before", [0, 3])
def test_resolution_times_are_positive_with_little_or_no_history(
    spark, write, closed_before
):
    one_hour_history = make_audit_trail(
        ("2024-05-01", "ana", OPENED), ("2024-05-01 01:00", "ana", CLOSED)
    )
    cases = [
        case(f"old{n}", modification_history=one_hour_history)
        for n in range(closed_before)
    ]
    cases.append(
        case("new", "z", modification_history=make_audit_trail((CUTOFF, "ana", OPENED)))
    )
    ((case_id, actual, predicted),) = collect_sorted_rows(
        models.predict_resolution_time(spark, write(DataSet(cases)))
    )
    assert (case_id, actual) == ("new", None) and 30 < predicted < 24 * 60


def test_forecast_captures_weekly_seasonality_and_is_comparable_to_mean_baseline(
    spark, sample_dir
):
    forecast = models.forecast_alert_volume(spark, sample_dir).toPandas()
    alerts = load_pandas_df("stg_alerts", sample_dir).dropna(subset="event_at")
    daily_counts = pd.crosstab(alerts.event_at.dt.floor("D"), alerts.tenant_id).asfreq(
        "D", fill_value=0
    )
    training = daily_counts[:"2024-12-03"]
    forecast_dates = pd.to_datetime(forecast.forecast_date)

    assert len(forecast) == 28 * (training.sum() > 0).sum()
    assert list(forecast.actual_alerts) == [
        daily_counts.at[key] for key in zip(forecast_dates, forecast.tenant_id)
    ]
    baseline = forecast.tenant_id.map(training.mean())
    squared_error = ((forecast.forecast_alerts - forecast.actual_alerts) ** 2).sum()
    assert squared_error <= 1.1 * ((baseline - forecast.actual_alerts) ** 2).sum()
    weekday_means = training.sum(axis=1).groupby(training.index.weekday).mean()
    weekday_forecasts = forecast.forecast_alerts.groupby(
        forecast_dates.dt.weekday
    ).sum()
    assert (
        weekday_forecasts[weekday_means.idxmax()]
        > weekday_forecasts[weekday_means.idxmin()]
        >= 0
    )


def test_forecast_is_not_skewed_by_single_spike_or_post_cutoff_alerts(spark, write):
    steady_alerts = [
        make_generic_alert(f"day{n}", at("2024-12-03") - timedelta(n))
        for n in range(70)
    ]
    spike_alerts = [make_generic_alert(f"storm{n}", "2024-11-05") for n in range(70)]
    held_out_alerts = [
        make_generic_alert(f"later{n}", "2024-12-04", tenant=tenant)
        for n, tenant in enumerate("aaz")
    ]
    forecast = models.forecast_alert_volume(
        spark, write(DataSet(steady_alerts + spike_alerts + held_out_alerts))
    ).toPandas()
    assert set(forecast.tenant_id) == {"a"} and forecast.actual_alerts.sum() == 2
    assert forecast.forecast_alerts.mean() == pytest.approx(2)
    assert forecast.forecast_alerts.max() < 2.5


def test_hosts_are_assigned_to_nearest_centroid(spark, sample_dir, tmp_path):
    hosts = models.cluster_host_profiles(spark, sample_dir, str(tmp_path)).toPandas()
    alerts = load_pandas_df("stg_alerts", sample_dir).dropna(
        subset=["hostname", "event_at"]
    )
    hour = alerts.event_at.dt.hour
    by_host = alerts.assign(
        severe_share=alerts.severity.isin(["high", "critical"]),
        false_positive_share=alerts.resolution == "false_positive",
        day_share=hour.between(6, 13),
        night_share=~hour.between(6, 21),
    ).groupby(["tenant_id", "hostname"])
    expected_profiles = by_host[list(SHARE_COLUMNS)].mean()[by_host.size() >= 5]
    actual_profiles = hosts.set_index(["tenant_id", "hostname"]).sort_index()
    pd.testing.assert_frame_equal(
        actual_profiles[list(SHARE_COLUMNS)], expected_profiles
    )

    centroids = hosts.groupby("cluster_id")[list(SHARE_COLUMNS)].mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        hosts[list(SHARE_COLUMNS)].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == hosts.cluster_id).mean() >= 0.95
    saved_clusters = (
        pd.read_parquet(tmp_path / "host_clusters").set_index("cluster_id").sort_index()
    )
    pd.testing.assert_frame_equal(saved_clusters[list(SHARE_COLUMNS)], centroids)
    assert saved_clusters.hosts.sum() == len(hosts)


@pytest.mark.parametrize("profiles", [1, 3, 5, 6])
def test_uses_as_many_clusters_as_distinct_profiles_allow(spark, write, profiles):
    alerts = [
        make_generic_alert(
            f"{host}{num_severe}-{n}",
            "2024-05-01",
            f"{host}{num_severe}",
            severe=n < num_severe,
        )
        for num_severe in range(profiles)
        for host in ("one", "twin")
        for n in range(5)
    ]
    hosts = models.cluster_host_profiles(spark, write(DataSet(alerts))).toPandas()
    assert set(hosts.cluster_id) == set(range(min(profiles, 5)))
    assert (hosts.groupby("severe_share").cluster_id.nunique() == 1).all()


def test_injected_anomalies_score_highest_with_expected_reasons(spark, write):
    start = at("2024-01-01 10:00")
    anomaly_time = at("2024-03-01 10:00")
    hosts = ("busy", "flooded", "escalating", "nocturnal", "novel")
    alerts = [
        make_generic_alert(f"{host}-{day}-{n}", start + timedelta(day), host)
        for host in hosts
        for day in range(61)
        for n in range(30 if host == "busy" else 2)
    ]
    alerts += [
        make_generic_alert(f"flood{n}", anomaly_time, "flooded") for n in range(28)
    ]
    alerts += [
        make_generic_alert(f"severe{n}", anomaly_time, "escalating", severe=True)
        for n in range(2)
    ]
    alerts += [
        make_generic_alert(f"night{n}", "2024-03-01 03:00", "nocturnal")
        for n in range(2)
    ]
    alerts += [make_generic_alert("new", anomaly_time, "novel", name="never seen")]
    inventory = [
        system(host, hostname=host, enrolled_at=to_iso("2023-06-01")) for host in hosts
    ]

    scores = models.score_unusual_host_days(
        spark, write(DataSet(alerts + inventory))
    ).toPandas()
    assert len(scores) == 5 * 61
    top_scores = scores.nlargest(4, "score")
    assert set(top_scores.event_date) == {date(2024, 3, 1)}
    assert dict(zip(top_scores.hostname, top_scores.main_reason)) == {
        "flooded": "volume",
        "escalating": "severity",
        "nocturnal": "night",
        "novel": "detection",
    }
    assert scores.drop(top_scores.index).score.max() < 1 < 5 < top_scores.score.min()


def test_every_host_day_has_finite_score(spark, awkward_dir):
    scores = models.score_unusual_host_days(spark, awkward_dir).toPandas()
    alerts = load_pandas_df("stg_alerts", awkward_dir).dropna(
        subset=["hostname", "event_at"]
    )
    assert scores.alert_count.sum() == len(alerts)
    assert not scores.duplicated(["tenant_id", "hostname", "event_date"]).any()
    assert np.isfinite(scores.score).all() and (scores.score >= 0).all()
