"""Tests for approximate and model-based jobs: error bounds, holdout accuracy and detection of injected causes."""

import json
import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from deskpulse.catalog import get_equivalent_sql, jobs, list_jobs_with_sql
from deskpulse.models.causes import incident_causes, compute_odds_ratios
from deskpulse.models.clusters import USAGE_FEATURES, host_usage_clusters
from deskpulse.models.predictions import battery_runtime_model, overheat_prediction
from deskpulse.plans.fleet import (
    QUANTILES,
    active_hosts_approx,
    metric_percentiles_approx,
)
from deskpulse.sources.storage import Folder
from deskpulse.sources.versioned import SnapshotTable
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.tables import write_tables

HOLDOUT = 3 * 86_400
OUTCOMES_SQL = """
WITH t AS (SELECT DISTINCT * FROM readings WHERE metric = 'temperature' AND isfinite(value))
SELECT seq, host, ts, EXISTS (
    FROM t hot WHERE hot.host = t.host AND hot.value >= 70 AND hot.ts > t.ts AND hot.ts <= t.ts + INTERVAL 300 SECONDS
) AS overheated
FROM t WHERE value < 70 AND ts >= '2025-03-31'
"""


def stored(spark, path):
    return SnapshotTable(Folder(spark, path)).read()


@pytest.mark.parametrize(
    "job", sorted(set(jobs()) - {*list_jobs_with_sql(), "capture_ingest"})
)
def test_empty_input_returns_no_rows(spark, tables, job):
    assert jobs()[job](spark, tables()).isEmpty()


def test_approx_percentiles_are_within_rank_error_bound(spark, samples):
    data_dir = str(samples / "sf0.01")
    query = f"""
        SELECT metric, coalesce(model, 'unknown') AS model, list(value) AS listed
        FROM ({get_equivalent_sql("finite_readings")}) LEFT JOIN hosts USING (host) GROUP BY 1, 2
    """
    groups = {
        (row["metric"], row["model"]): np.array(row["listed"])
        for row in run_sql(query, data_dir).to_pylist()
    }
    estimates = metric_percentiles_approx(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups[row.metric, row.model]
        assert row.n_readings == len(values)
        for name, quantile in QUANTILES.items():
            assert (values < row[name]).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.005) * len(values) - 1


def test_approx_distinct_host_counts_are_within_tolerance(spark, tables):
    rng = random.Random(1)
    hours = [0, 1, 2, 23, 24, 30, 60]
    rows = [
        {
            "host": rng.randrange(40_000),
            "metric": "cpu",
            "ts": rng.choice(hours) * 3600 + 7,
        }
        for _ in range(60_000)
    ]
    hosts_by_hour = defaultdict(set)
    for row in rows:
        hosts_by_hour[row["ts"] // 3600].add(row["host"])
    rolling_24h_hosts = {
        hour: set().union(
            *(hosts_by_hour[other] for other in hours if 0 <= hour - other < 24)
        )
        for hour in hours
    }
    estimates = collect_rows(
        active_hosts_approx(spark, tables(readings=rows)),
        "hosts_hour hosts_24h",
        by="hour_start",
    )
    assert estimates == [
        pytest.approx(
            (len(hosts_by_hour[hour]), len(rolling_24h_hosts[hour])), rel=0.03
        )
        for hour in hours
    ]


def test_overheat_prediction_meets_holdout_auc_threshold(spark, samples, output_dir):
    data_dir = str(samples / "sf0.1")
    result = overheat_prediction(spark, data_dir, output_dir)
    assert_same_rows(result.drop("risk"), run_sql(OUTCOMES_SQL, data_dir))
    scored_pdf = result.toArrow().to_pandas()
    n_pos = scored_pdf.overheated.sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.overheated].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * (len(scored_pdf) - n_pos))
    assert scored_pdf.risk.between(0, 1).all()
    assert auc >= 0.8
    assert stored(
        spark, f"{output_dir}/overheat_prediction/quality"
    ).first().roc_auc == pytest.approx(auc, abs=1e-3)


def test_risk_has_no_leakage_from_future_readings(
    spark, awkward, awkward_dir, tmp_path
):
    result = overheat_prediction(spark, awkward_dir)
    assert_same_rows(result.drop("risk"), run_sql(OUTCOMES_SQL, awkward_dir))
    early_readings = [row for row in awkward["readings"] if row["ts"] <= HOLDOUT + 500]
    early_result = overheat_prediction(
        spark, write_tables(tmp_path, readings=early_readings, hosts=awkward["hosts"])
    )
    early_risks = dict(collect_rows(early_result, "seq risk"))
    risks = dict(collect_rows(result, "seq risk"))
    assert early_risks
    assert early_risks == pytest.approx(
        {seq: risks[seq] for seq in early_risks}, abs=1e-6
    )


@pytest.mark.parametrize(
    "past", [[], [0, 30, 60]], ids=["no history", "never overheated"]
)
def test_risk_without_positive_training_examples(spark, tables, past):
    readings = [
        {"metric": "temperature", "value": 40, "ts": ts} for ts in [*past, HOLDOUT]
    ]
    (risk,) = collect_rows(
        overheat_prediction(spark, tables(readings=readings)), "risk"
    )
    assert 0 <= risk <= 0.5


def test_battery_model_outperforms_constant_baseline(spark, samples, output_dir):
    result = (
        battery_runtime_model(spark, str(samples / "sf0.1"), output_dir)
        .toArrow()
        .to_pandas()
    )
    metrics = stored(spark, f"{output_dir}/battery_runtime_model/quality").first()
    assert result.reported_s.isna().any() and (result.predicted_s >= 0).all()
    assert metrics.mean_error_s == pytest.approx(
        (result.predicted_s - result.reported_s).abs().mean()
    )
    assert metrics.mean_error_s < 0.4 * metrics.constant_error_s


def test_battery_model_ignores_holdout_labels_and_handles_unseen_hardware(
    spark, tables
):
    # Synthetic probe output.
    lines = [
        (1, 0, "Discharging, 60%, 01:00:59"),
        (1, 1, "Charging, 9%, 09:00"),
        (2, HOLDOUT, "Discharging, 30%, 07:00"),
    ]
    captures = [
        {"host": host, "ts": ts, "source": "acpi", "payload": f"Battery 0: {text}"}
        for host, ts, text in lines
    ]
    result = battery_runtime_model(
        spark, tables(captures=captures, hosts=[{"model": "old"}, {"model": "new"}])
    )
    assert collect_rows(result, "pct reported_s predicted_s") == [(30, 25_200, 1_800)]


def best_kmeans_cost(points: np.ndarray, n_clusters: int) -> float:
    """Return the lowest k-means cost across random restarts of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(100):
        centroids = rng.choice(points, n_clusters, replace=False)
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean().to_numpy()
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("fleet", ["sf0.01", "sf0.1"])
def test_clusters_are_compact_and_ordered_by_cpu(spark, samples, output_dir, fleet):
    hosts_pdf = (
        host_usage_clusters(spark, str(samples / fleet), output_dir)
        .toArrow()
        .to_pandas()
    )
    points = hosts_pdf[list(USAGE_FEATURES)].to_numpy()
    means = hosts_pdf.groupby("cluster_no")[list(USAGE_FEATURES)].mean()
    distances = ((points[:, None] - means.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(hosts_pdf)), hosts_pdf.cluster_no - 1]
    assert list(means.index) == [1, 2, 3, 4] and means.mean_cpu.is_monotonic_increasing
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    assert assigned_distances.sum() <= 1.25 * best_kmeans_cost(points, 4)
    centroids = collect_rows(
        stored(spark, f"{output_dir}/host_usage_clusters/centres"),
        " ".join(USAGE_FEATURES),
        by="cluster_no",
    )
    assert np.allclose(centroids, means, atol=0.5)


@pytest.mark.parametrize(
    "loads",
    [[60, 5, 60], [1, 1.001, 1.002, 1.003, *[99] * 40]],
    ids=["two points", "lopsided"],
)
def test_uses_maximum_possible_cluster_count(spark, tables, loads):
    gauges = [
        (host, metric, load)
        for host, load in enumerate(loads)
        for metric in ("cpu", "memory")
    ] * 10
    readings = [
        {"host": host, "metric": metric, "value": load} for host, metric, load in gauges
    ]
    cluster_ids = collect_rows(
        host_usage_clusters(spark, tables(readings=readings)),
        "cluster_no",
        by="mean_cpu",
    )
    assert cluster_ids == sorted(cluster_ids)
    assert set(cluster_ids) == set(range(1, min(4, len(set(loads))) + 1))


def layout(host, ts, *apps):
    nodes = [{"window": 1, "window_properties": {"class": app}} for app in apps]
    return {"host": host, "ts": ts, "payload": json.dumps({"nodes": nodes})}


def test_injected_causes_rank_first(spark, tables):
    """Every host runs an editor. After normal baseline readings, a third open a game and a third change a setting."""
    readings, trees, overrides = [], [], []
    for host in range(60):
        is_gaming = host % 3 == 0
        setting_changed = host % 3 == 1
        for metric, has_incident in (("cpu", is_gaming), ("memory", setting_changed)):
            readings += [{"host": host, "ts": 10, "metric": metric, "value": 5}]
            readings += [
                {
                    "host": host,
                    "ts": 600,
                    "metric": metric,
                    "value": 99 if has_incident else 5,
                }
            ]
        trees += [
            layout(host, 0, "Editor"),
            layout(host, 500, "Editor", *["Game"] * is_gaming),
        ]
        overrides += [
            {
                "host": host,
                "name": "dt",
                "precedence": 1,
                "set_at": 600 if setting_changed else 601,
            }
        ]
    readings += [{"host": 99, "metric": "cpu", "value": 99}]

    result = incident_causes(
        spark, tables(readings=readings, window_trees=trees, host_settings=overrides)
    )
    summary_df = result.groupBy(
        "metric", "cause_rank", "cause_kind", "cause", "likely"
    ).count()
    assert collect_rows(
        summary_df, " ".join(summary_df.columns), by="metric cause_rank cause_kind"
    ) == [
        ("cpu", 1, "application", "game", True, 20),
        ("cpu", 1, "none", None, False, 1),
        ("cpu", 2, "application", "editor", False, 20),
        ("memory", 1, "setting_change", "dt", True, 20),
        ("memory", 2, "application", "editor", False, 20),
    ]


def test_app_confounded_with_host_is_not_a_likely_cause(spark, tables):
    observations = [(host, step) for host in range(10) for step in range(40)]
    readings = [
        {
            "host": host,
            "ts": 900 * step,
            "metric": "cpu",
            "value": 99 if host == 0 and step % 4 else 5,
        }
        for host, step in observations
    ]
    trees = [
        layout(host, 900 * step, "Bench" if host == 0 else "Editor")
        for host, step in observations
    ]
    result = incident_causes(spark, tables(readings=readings, window_trees=trees))
    assert set(collect_rows(result, "cause odds_ratio likely", by="first_seq")) == {
        ("bench", 1, False)
    }


def test_odds_ratio_matches_standard_formula_for_single_large_stratum(spark):
    observations_df = spark.range(10_000).selectExpr(
        "id", "1 AS host", "'cpu' AS metric", "id < 4000 AS is_case"
    )
    exposures_df = observations_df.where("id < 3000 OR id >= 8000").selectExpr(
        "*", "'k' AS cause_kind", "'c' AS cause"
    )
    std_error = math.sqrt(1 / 3000 + 1 / 1000 + 1 / 2000 + 1 / 4000)
    assert collect_rows(
        compute_odds_ratios(exposures_df, observations_df),
        "odds_ratio odds_ratio_low",
        by="cause",
    ) == [pytest.approx((6, 6 * math.exp(-1.96 * std_error)), rel=0.002)]


def test_setting_changes_use_six_hour_lookback(spark, tables):
    ages = {"just": 0, "limit": 6 * 3600, "old": 6 * 3600 + 1, "future": -1}
    overrides = [
        {"name": name, "precedence": 1, "set_at": 600 - age}
        for name, age in ages.items()
    ]
    data_dir = tables(
        readings=[{"ts": 600, "metric": "cpu", "value": 99}], host_settings=overrides
    )
    assert collect_rows(incident_causes(spark, data_dir), "cause", by="cause_rank") == [
        "just",
        "limit",
    ]


def test_each_episode_has_one_top_ranked_cause(spark, awkward_dir):
    top_causes_df = incident_causes(spark, awkward_dir).where("cause_rank = 1")
    episodes = run_sql(
        f"SELECT first_seq, host, metric, started_at FROM ({get_equivalent_sql('alert_episodes')})",
        awkward_dir,
    )
    assert_same_rows(top_causes_df.select(*episodes.column_names), episodes)
