"""Test models for holdout accuracy, agreement with closed-form solutions, and data leakage."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from ringledger.models import scorecard
from ringledger.models.agent_effects import adjusted_connect_rates
from ringledger.models.anomalies import score_agent_day_anomalies
from ringledger.models.segments import agent_segments
from ringledger.plans import models
from ringledger.plans.inputs import enriched_history
from ringledger.schema import UTC_OFFSET
from ringledger.sources.tables import read_table
from tests.builders import at, call, build_enriched_calls, write_tables
from tests.comparison import (
    collect_dicts,
    in_any_order,
    get_physical_plan,
    collect_rows,
    settings,
)

SCORE_COLUMNS = {
    models.intent_to_pay_model: "intent_score",
    models.connect_propensity_model: "connect_score",
    models.promised_amount_model: "estimated_amount",
    models.call_volume_forecast: "forecast_calls",
    models.promised_revenue_forecast: "forecast_amount",
}


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def history(spark, sample_tables):
    return to_pandas(enriched_history(spark, sample_tables))


def is_held_out(calls, days):
    return calls.call_date > calls.call_date.max() - timedelta(days)


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize(
    ("query", "label", "least_area"),
    [
        (models.intent_to_pay_model, "promised", 0.85),
        (models.connect_propensity_model, "connected", 0.64),
    ],
)
def test_holdout_scores_meet_min_auc_and_are_calibrated(
    spark, sample_tables, history, query, label, least_area
):
    scored = to_pandas(query(spark, sample_tables))
    labels = scored[label]
    scores = scored[SCORE_COLUMNS[query]]
    assert sorted(scored.call_id) == sorted(history.call_id[is_held_out(history, 21)])
    assert scores.between(0, 1).all()
    assert compute_roc_auc(labels, scores) >= least_area
    assert abs(scores.mean() - labels.mean()) <= 0.05


def test_amount_estimates_beat_median_baseline(spark, sample_tables, history):
    is_eligible = history.disposition_code.isin(["SALE", "PROMISE_TO_PAY"]) & (
        history.amount_promised > 0
    )
    median = history.amount_promised[is_eligible & ~is_held_out(history, 21)].median()
    scored = to_pandas(models.promised_amount_model(spark, sample_tables))
    assert (scored.estimated_amount > 0).all() and scored.amount_promised.isna().any()
    labeled = scored[scored.amount_promised > 0]
    model_error, baseline_error = (
        np.log(pred / labeled.amount_promised).abs().mean()
        for pred in (labeled.estimated_amount, median)
    )
    assert model_error <= 0.85 * baseline_error


def test_volume_forecast_beats_hourly_mean_baseline(spark, sample_tables, history):
    holdout_mask = is_held_out(history, 14)
    hourly_mean = (~holdout_mask).sum() / (
        24 * ((history.call_date.max() - history.call_date.min()).days + 1 - 14)
    )
    forecast = to_pandas(models.call_volume_forecast(spark, sample_tables)).set_index(
        ["call_date", "call_hour"]
    )
    actual = forecast.actual_calls
    assert len(forecast) == 336 and (forecast.forecast_calls >= 0).all()
    assert (
        actual[actual > 0].to_dict()
        == history[holdout_mask].groupby(["call_date", "call_hour"]).size().to_dict()
    )
    assert (forecast.forecast_calls - actual).abs().mean() <= 0.7 * (
        hourly_mean - actual
    ).abs().mean()


def test_revenue_forecast_error_is_comparable_to_weekday_mean_baseline(
    spark, sample_tables, history
):
    promised = history.amount_promised.where(
        history.disposition_code == "PROMISE_TO_PAY", 0.0
    )
    daily = (
        promised.groupby([pd.to_datetime(history.call_date), history.language])
        .sum()
        .unstack()
    )
    daily = daily.asfreq("D").fillna(0)
    train, holdout = daily[:-14], daily[-14:]
    baseline = train.groupby(train.index.weekday).mean().loc[holdout.index.weekday]
    forecast = to_pandas(
        models.promised_revenue_forecast(spark, sample_tables)
    ).sort_values(["call_date", "language"])
    assert np.allclose(forecast.actual_amount, holdout.to_numpy().ravel())
    mae = (forecast.forecast_amount - forecast.actual_amount).abs().mean()
    assert mae <= 1.5 * np.abs(baseline.to_numpy() - holdout.to_numpy()).mean()


@pytest.mark.parametrize(
    ("query", "days", "hidden", "keys"),
    [
        (
            models.intent_to_pay_model,
            21,
            {"disposition_code": "SALE", "amount_promised": 1.0},
            ["call_id"],
        ),
        (
            models.connect_propensity_model,
            21,
            {"call_outcome": "dropped", "end_time": at(10**8)},
            ["call_id"],
        ),
        (models.promised_amount_model, 21, {"amount_promised": None}, ["call_id"]),
        (
            models.promised_revenue_forecast,
            14,
            {"amount_promised": 9e6},
            ["language", "call_date"],
        ),
        (
            models.call_volume_forecast,
            14,
            {"start_time": None},
            ["call_date", "call_hour"],
        ),
    ],
)
def test_predictions_ignore_holdout_labels_and_row_order(
    spark, small_tables, tmp_path, query, days, hidden, keys
):
    calls = collect_dicts(read_table(spark, small_tables, "call_history"))
    latest_start = max(row["start_time"] for row in calls)
    hidden = {
        name: latest_start if name == "start_time" else value
        for name, value in hidden.items()
    }
    holdout_start = (latest_start + UTC_OFFSET).date() - timedelta(days - 1)
    modified_calls = [
        (
            row | hidden
            if (row["start_time"] + UTC_OFFSET).date() >= holdout_start
            else row
        )
        for row in calls
    ]
    before, after = (
        [
            score
            for *_, score in sorted(
                collect_rows(query(spark, folder), *keys, SCORE_COLUMNS[query])
            )
        ]
        for folder in (
            small_tables,
            write_tables(tmp_path, call_history=reversed(modified_calls)),
        )
    )
    assert before == after


def test_scores_are_unchanged_when_levels_are_too_large_to_broadcast(
    spark, small_tables, monkeypatch
):
    broadcast_rows = sorted(
        collect_rows(models.connect_propensity_model(spark, small_tables))
    )
    monkeypatch.setattr(scorecard, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffled_df = models.connect_propensity_model(spark, small_tables)
        assert "Broadcast" not in get_physical_plan(shuffled_df)
        assert sorted(collect_rows(shuffled_df)) == broadcast_rows


@pytest.mark.parametrize(
    "query", [*SCORE_COLUMNS, models.agent_segments, models.unusual_agent_days]
)
@pytest.mark.parametrize("kind", ["one day", "all alike", "two kinds"])
def test_models_handle_degenerate_training_data(spark, tmp_path, query, kind):
    overrides = {
        "call_outcome": "dropped",
        "disposition_code": "PROMISE_TO_PAY",
        "amount_promised": 99.0,
    }
    calls = [
        call(
            f"C{n}",
            at(0 if kind == "one day" else n * 86_400),
            **(overrides if kind == "two kinds" and n % 2 else {}),
        )
        for n in range(40)
    ]
    calls[-1] |= {"agent_id": None, "customer_phone": None}
    rows = collect_dicts(query(spark, write_tables(tmp_path, call_history=calls)))
    assert rows and all(
        math.isfinite(row[SCORE_COLUMNS[query]])
        for row in rows
        if query in SCORE_COLUMNS
    )


def test_forecasts_cover_two_weeks_with_shorter_history(spark, tmp_path):
    folder = write_tables(tmp_path, call_history=[call()])
    assert models.call_volume_forecast(spark, folder).count() == 14 * 24
    assert models.promised_revenue_forecast(spark, folder).count() == 14


@pytest.mark.parametrize("source", ["small_tables", "awkward"])
def test_adjusted_rates_match_closed_form_ridge_solution(spark, request, source):
    folder = request.getfixturevalue(source)
    calls = to_pandas(enriched_history(spark, folder)).dropna(
        subset=["agent_id", "customer_phone"]
    )
    connected = (calls.call_outcome == "connected").astype(float)
    agent_dummies = pd.get_dummies(calls.agent_id, dtype=float)
    design = np.hstack(
        [agent_dummies, pd.get_dummies(calls.customer_phone, dtype=float)]
    )
    regularized_gram = design.T @ design + 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(
        regularized_gram, design.T @ (connected - connected.mean())
    )

    rates = (
        to_pandas(models.adjusted_agent_connect_rate(spark, folder))
        .set_index("agent_id")
        .sort_index()
    )
    assert list(rates.index) == list(agent_dummies.columns) and list(
        rates.total_calls
    ) == list(agent_dummies.sum())
    assert np.allclose(
        rates.raw_rate, connected.groupby(calls.agent_id).mean(), rtol=0, atol=1e-12
    )
    assert np.allclose(
        rates.adjusted_rate, connected.mean() + effects[: len(rates)], rtol=0, atol=1e-8
    )


def test_adjusted_rates_raise_when_solver_does_not_converge(spark, small_tables):
    with pytest.raises(ArithmeticError):
        adjusted_connect_rates(enriched_history(spark, small_tables), max_passes=1)


def test_segments_explain_most_variance_regardless_of_partitioning(
    spark, sample_tables, history
):
    segments_df = models.agent_segments(spark, sample_tables)
    agents = to_pandas(segments_df).set_index("agent_id").sort_index()
    segment = agents.pop("segment")
    features_by_agent = pd.DataFrame(
        {
            "connect_share": history.call_outcome == "connected",
            "drop_share": history.call_outcome == "dropped",
            "promise_share": history.disposition_code == "PROMISE_TO_PAY",
            "long_share": history.call_duration_seconds > 300,
        }
    ).groupby(history.agent_id)
    pd.testing.assert_frame_equal(
        agents, features_by_agent.mean()[features_by_agent.size() >= 10]
    )

    scaled = (agents - agents.mean()) / agents.std(ddof=0)
    inertia = (
        ((scaled - scaled.groupby(segment).transform("mean")) ** 2).to_numpy().sum()
    )
    assert (
        set(segment) == {0, 1, 2, 3} and inertia <= 0.5 * (scaled**2).to_numpy().sum()
    )
    repartitioned_df = agent_segments(
        enriched_history(spark, sample_tables).repartition(5)
    )
    assert in_any_order(collect_rows(repartitioned_df)) == in_any_order(
        collect_rows(segments_df)
    )


def test_flags_injected_anomalies_but_not_low_volume_across_all_agents(spark):
    rng = random.Random(8)
    volumes = {("A0", 10): 120, ("A1", 11): 0}
    anomalies = {
        ("A2", 12): {"call_outcome": "dropped"},
        ("A3", 13): {"seconds": 2000},
        ("A4", 15): {"amount_promised": 90_000.0},
    }
    calls = []
    for agent, day in ((f"A{i}", day) for i in range(20) for day in range(30)):
        for _ in range(
            volumes.get(
                (agent, day), rng.randint(3, 6) if day % 7 == 0 else rng.randint(24, 36)
            )
        ):
            defaults = {
                "call_outcome": rng.choice(
                    ["connected", "no_answer", "no_answer", "dropped"]
                ),
                "seconds": rng.randint(30, 300),
                "amount_promised": rng.uniform(500, 5000),
            }
            calls.append(
                call(
                    start=at(day * 86_400),
                    agent_id=agent,
                    **defaults | anomalies.get((agent, day), {}),
                )
            )

    # Random durations produce a few outlier days by chance, so find those by brute force.
    calls_pdf = pd.DataFrame(calls)
    log_durations = np.log1p(
        (calls_pdf.end_time - calls_pdf.start_time).dt.total_seconds()
    )
    outliers = {}
    for (agent, start), group in log_durations.groupby(
        [calls_pdf.agent_id, calls_pdf.start_time]
    ):
        baseline = log_durations[
            (calls_pdf.agent_id == agent) & (calls_pdf.start_time != start)
        ]
        if abs(group.mean() - baseline.mean()) > 4 * baseline.std(ddof=0) * math.sqrt(
            1 / len(group) + 1 / len(baseline)
        ):
            outliers[agent, (start - at(0)).days] = "duration"

    scored_df = score_agent_day_anomalies(build_enriched_calls(spark, calls))
    flagged = collect_rows(
        scored_df.where("is_unusual"), "agent_id", "call_date", "reasons"
    )
    assert {
        (agent, (day - at(0).date()).days): reasons for agent, day, reasons in flagged
    } == outliers | {
        ("A0", 10): "volume",
        ("A1", 11): "volume",
        ("A2", 12): "connects, drops",
        ("A3", 13): "duration",
        ("A4", 15): "amount",
    }
