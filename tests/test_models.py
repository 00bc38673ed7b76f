"""Tests for the models: exact models are compared with brute force, and predictive models are scored on held-out events."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise
from statistics import fmean, median, pstdev

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, when

from clicksieve.functions.text import fold_literal
from clicksieve.functions.times import to_timestamp_column
from clicksieve.models.anomalies import anomalous_sessions
from clicksieve.models.channel_paths import BUSY_STATES, channel_removal_effects
from clicksieve.models.channel_prediction import predict_missing_channels
from clicksieve.models.propensity import session_purchase_propensity
from clicksieve.models.purchase_values import (
    estimate_purchase_values,
    purchase_value_limits,
)
from clicksieve.models.rule_suggestions import suggest_quality_rules
from clicksieve.models.volume_forecast import forecast_channel_volume
from clicksieve.operators.rules import run_custom_rules
from clicksieve.plans.inputs import AS_OF, web_events
from clicksieve.plans.learning import queries
from clicksieve.plans.learning.queries import FORECAST_FROM, TRAIN_BEFORE
from clicksieve.schemas import CHECK_RULES_SCHEMA, CURRENCIES
from clicksieve.sources import synthetic
from clicksieve.sources.storage import materialize
from tests.compare import run_reference_sql
from tests.rows import NOON, collect_dicts, event, make_df, read_rows

AFTER_TRAINING_CUTOFF = TRAIN_BEFORE + timedelta(days=1)


def read_journey_paths(data_dir: str) -> list[list]:
    """Return each journey as a list of channels that begins with START and ends with WON or LOST."""
    clean_ids = set(run_reference_sql("clean_events", data_dir)["id"].to_pylist())
    converted_paths = []
    open_paths = defaultdict(list)
    for row in sorted(
        read_rows(data_dir), key=lambda row: (row["event_ts"], row["id"])
    ):
        if row["id"] in clean_ids:
            open_paths[row["user_pseudo_id"]].append(fold_literal(row["source_medium"]))
            if fold_literal(row["event_name"]) == "purchase":
                converted_paths.append(
                    ["START", *open_paths.pop(row["user_pseudo_id"]), "WON"]
                )
    return converted_paths + [
        ["START", *channels, "LOST"] for channels in open_paths.values()
    ]


def compute_conversion_probability(
    journeys: list[list], removed_channel: str | None = None
) -> float:
    transitions = pd.DataFrame(
        [transition for journey in journeys for transition in pairwise(journey)]
    )
    probs = pd.crosstab(transitions[0], transitions[1], normalize="index").drop(
        index=[removed_channel] if removed_channel is not None else []
    )
    matrix = probs.reindex(columns=[*probs.index, "WON"], fill_value=0).to_numpy()
    return np.linalg.solve(np.eye(len(probs)) - matrix[:, :-1], matrix[:, -1])[
        probs.index.get_loc("START")
    ]


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(
    ("tables", "busy"), [("awkward_dir", BUSY_STATES), ("sample_dir", 6)]
)
def test_removal_effects_match_brute_force(spark, request, tables, busy):
    data_dir = request.getfixturevalue(tables)
    journeys = read_journey_paths(data_dir)
    journey_counts = Counter(
        channel for journey in journeys for channel in set(journey[1:-1])
    )
    effects = channel_removal_effects(
        web_events(spark, data_dir), AS_OF, busy
    ).collect()
    assert {
        fold_literal(row.source_medium): row.journeys for row in effects
    } == journey_counts
    baseline_prob = compute_conversion_probability(journeys)
    for row in effects:
        prob_without = compute_conversion_probability(
            journeys, fold_literal(row.source_medium)
        )
        assert row[2:] == pytest.approx(
            (baseline_prob, prob_without, prob_without / baseline_prob), abs=1e-11
        )


def test_removal_effects_of_a_hub_with_thousands_of_small_channels(spark):
    """Each visitor goes from the hub to a unique channel and back, and half of the visitors then purchase at the hub."""
    num_visitors, rows = 3_000, []
    for visitor in range(num_visitors):
        steps = [
            ("hub", "page_view"),
            (f"c{visitor}", "page_view"),
            ("hub", ("purchase", "page_view")[visitor % 2]),
        ]
        for channel, name in steps:
            rows.append(
                event(
                    len(rows),
                    user_pseudo_id=str(visitor),
                    source_medium=channel,
                    event_name=name,
                )
            )
    effects = {
        row[0]: row.probability_without
        for row in channel_removal_effects(make_df(spark, rows), AS_OF).collect()
    }
    assert effects.pop("hub") == pytest.approx(0, abs=1e-12)
    assert list(effects.values()) == pytest.approx(
        [num_visitors / (2 * num_visitors + 2)] * num_visitors, abs=1e-12
    )


def test_removal_effects_without_any_purchase(spark):
    effects = channel_removal_effects(
        make_df(spark, [event(1, event_name="page_view")]), AS_OF
    )
    assert effects.collect() == [("search / paid", 1, 0, 0, None)]


def read_priced_purchases(data_dir: str) -> list[dict]:
    rows = (
        {**row, "currency": fold_literal(row["currency"] or "").upper()}
        for row in read_rows(data_dir)
    )
    priced_rows = (
        row
        for row in rows
        if row["value"] is not None and row["currency"] in CURRENCIES
    )
    return [row for row in priced_rows if fold_literal(row["event_name"]) == "purchase"]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_value_limits_match_reference_sigma_clipping(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    purchases = read_priced_purchases(data_dir)
    limits = queries.purchase_value_limits(spark, data_dir).collect()
    assert sorted(row.currency for row in limits) == sorted(CURRENCIES)
    for row in limits:
        inliers = log_values = [
            math.log(p["value"])
            for p in purchases
            if p["currency"] == row.currency and p["value"] > 0
        ]
        previous_inliers = None
        while inliers != previous_inliers:
            previous_inliers, mean, max_deviation = (
                inliers,
                fmean(inliers),
                3 * pstdev(inliers),
            )
            inliers = [value for value in inliers if abs(value - mean) <= max_deviation]
        assert row[1:3] == (len(log_values), len(log_values) - len(inliers))
        assert row[3:] == pytest.approx(
            tuple(map(math.exp, (mean - max_deviation, mean, mean + max_deviation))),
            rel=1e-9,
        )


def test_identical_and_boundary_amounts_are_not_outliers(spark):
    amounts = {
        "BRL": ["0.10"] * 7,
        "USD": ["7.77"] * 9 + ["123.45"],
        "EUR": ["7.77"] * 10 + ["123.45"],
    }
    rows = [
        event(0, currency=currency, value=Decimal(value))
        for currency, values in amounts.items()
        for value in values
    ]
    limits = purchase_value_limits(make_df(spark, rows)).collect()
    assert {row.currency: row.outliers for row in limits} == {
        "BRL": 0,
        "USD": 0,
        "EUR": 1,
    }


@pytest.mark.parametrize(
    ("tables", "least_area"), [("medium_dir", 0.58), ("large_dir", 0.63)]
)
def test_propensity_meets_minimum_auc_on_held_out_sessions(
    spark, request, tables, least_area
):
    scores = queries.session_purchase_propensity(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    num_positives = scores.purchased.sum()
    auc = (
        scores.probability.rank()[scores.purchased].mean() - (num_positives + 1) / 2
    ) / (len(scores) - num_positives)
    assert auc >= least_area
    assert scores.probability.mean() == pytest.approx(scores.purchased.mean(), abs=0.03)


def test_propensity_uses_only_first_event_even_without_training_data(spark, tmp_path):
    page_views = [
        event(
            session_id,
            session_id=session_id,
            event_name="page_view",
            event_ts=AFTER_TRAINING_CUTOFF,
        )
        for session_id in (1, 2)
    ]
    purchases = [
        event(
            row_id,
            session_id=row_id - 1,
            event_ts=AFTER_TRAINING_CUTOFF,
            source_medium="mail",
        )
        for row_id in (3, 4)
    ]
    scores = session_purchase_propensity(
        make_df(spark, page_views + purchases), TRAIN_BEFORE, str(tmp_path / "model")
    )
    assert sorted(scores.collect()) == [(1, False, 0.5), (2, True, 0.5)]


def test_channel_prediction_beats_majority_class_baseline(spark, large_dir):
    predictions = queries.missing_channel_prediction(spark, large_dir).toPandas()
    assert predictions.confidence.between(0, 1).all()
    labeled = predictions.dropna()[["recorded_channel", "predicted_channel"]].map(
        fold_literal
    )
    baseline_accuracy = labeled.recorded_channel.value_counts(normalize=True).max()
    assert (
        labeled.recorded_channel == labeled.predicted_channel
    ).mean() >= baseline_accuracy + 0.15


def test_channel_prediction_trains_only_on_sessions_before_cutoff(spark, tmp_path):
    held_out_rows = [
        event(
            n,
            session_id=n,
            event_ts=AFTER_TRAINING_CUTOFF,
            source_medium="new",
            page_location=None,
        )
        for n in range(2, 30)
    ]
    for training_rows, expected_channel in (
        ([event(1, source_medium="old")], "old"),
        ([], None),
    ):
        predictions = predict_missing_channels(
            make_df(spark, training_rows + held_out_rows),
            TRAIN_BEFORE,
            str(tmp_path / "model"),
        )
        assert [row.predicted_channel for row in predictions.collect()] == [
            expected_channel
        ] * len(held_out_rows)


def test_value_estimates_beat_median_baseline(spark, large_dir):
    valid_purchases = [
        row for row in read_priced_purchases(large_dir) if 0 < row["value"] <= 1_000_000
    ]
    medians = {
        currency: median(
            row["value"]
            for row in valid_purchases
            if row["currency"] == currency and row["ingested_at"] < TRAIN_BEFORE
        )
        for currency in CURRENCIES
    }
    estimates = queries.purchase_value_estimates(spark, large_dir).collect()
    assert all(0 < row.estimated_value < math.inf for row in estimates)
    held_out_rows = [row for row in estimates if row.value_usable]
    assert {row.id for row in held_out_rows} == {
        row["id"] for row in valid_purchases if row["ingested_at"] >= TRAIN_BEFORE
    }
    error = fmean(
        abs(math.log(row.estimated_value / float(row.value))) for row in held_out_rows
    )
    assert error <= 0.9 * fmean(
        abs(math.log(medians[row.currency] / row.value)) for row in held_out_rows
    )


def test_value_estimates_with_one_or_no_training_row(spark, tmp_path):
    scoring_rows = [
        event(2, value=None, items=2**31 - 1),
        event(3, event_ts=AFTER_TRAINING_CUTOFF, value=Decimal(999), currency="eur"),
    ]
    for training_rows, expected_value in (([event(1)], pytest.approx(10)), ([], None)):
        estimates = estimate_purchase_values(
            make_df(spark, training_rows + scoring_rows),
            TRAIN_BEFORE,
            str(tmp_path / "model"),
        )
        assert [row.estimated_value for row in estimates.collect()] == [
            expected_value
        ] * 2


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    events = pd.read_parquet(
        f"{data_dir}/web_events.parquet", columns=["source_medium", "ingested_at"]
    )
    volumes = Counter(
        zip(
            events.source_medium.fillna("(null)").map(fold_literal),
            events.ingested_at.dt.date,
        )
    )
    forecast = queries.channel_volume_forecast(spark, data_dir).collect()
    assert len(forecast) == 7 * len(
        {channel for channel, day in volumes if day < FORECAST_FROM}
    )
    error = naive_error = 0
    for row in forecast:
        channel = fold_literal(row.source_medium)
        assert row.records == volumes[channel, row.ingest_date]
        assert (
            0 <= row.lower_limit <= row.expected_records <= row.upper_limit < math.inf
        )
        error += abs(row.records - row.expected_records)
        naive_error += abs(
            row.records - volumes[channel, row.ingest_date - timedelta(days=7)]
        )
    assert error <= naive_error
    assert fmean(row.is_unusual for row in forecast) <= 0.1


def test_forecast_flags_tracking_outage(spark, large_dir):
    in_outage = (col("source_medium") == "quorvo / cpc") & (
        col("ingested_at").cast("date") == FORECAST_FROM
    )
    forecast = forecast_channel_volume(
        web_events(spark, large_dir).where(~in_outage), FORECAST_FROM
    )
    assert (
        forecast.where(col("ingest_date") == FORECAST_FROM)
        .orderBy(desc("expected_records"))
        .first()
        .is_unusual
    )


def test_forecast_retains_seasonality_of_weekday_last_seen_months_ago(spark):
    monday = NOON - timedelta(weeks=20)
    non_mondays = [
        day for day in (monday + timedelta(days=n) for n in range(140)) if day.weekday()
    ]
    events = make_df(
        spark,
        [event(n, event_ts=day) for n, day in enumerate([monday] * 9 + non_mondays)],
    )
    forecast = forecast_channel_volume(events, NOON.date(), days=2).orderBy(
        "ingest_date"
    )
    assert [row.expected_records for row in forecast.collect()] == pytest.approx([9, 1])


def test_injected_crawler_and_looping_tag_are_flagged_as_anomalies(
    spark, medium_dir, tmp_path
):
    crawler_rows = [
        event(
            -n,
            session_id=-1,
            event_name="page_view",
            event_ts=NOON + timedelta(seconds=n),
        )
        for n in range(150)
    ]
    looping_tag_rows = [
        event(-n, session_id=-2, event_ts=NOON + timedelta(minutes=n))
        for n in range(200, 208)
    ]
    events = web_events(spark, medium_dir).union(
        make_df(spark, crawler_rows + looping_tag_rows)
    )
    anomalies = anomalous_sessions(events, AS_OF, str(tmp_path / "model"))
    flagged = dict(anomalies.select("session_id", "suspicion").collect())
    assert (flagged[-1], flagged[-2]) == ("bot_like", "mis_tagged")
    assert len(flagged) < 0.02 * events.select("session_id").distinct().count()


def test_suggested_rules_are_new_and_fail_only_on_data_drift(spark, medium_dir):
    suggested = collect_dicts(queries.suggest_quality_rules(spark, medium_dir))
    existing = read_rows(medium_dir, "check_rules")
    for fields in (
        ["rule_id"],
        CHECK_RULES_SCHEMA.names[CHECK_RULES_SCHEMA.names.index("kind") :],
    ):
        existing_keys, suggested_keys = (
            {repr([row[name] for name in fields]) for row in rows}
            for rows in (existing, suggested)
        )
        assert (
            len(suggested_keys) == len(suggested) and not existing_keys & suggested_keys
        )
    assert {row["column_name"] for row in suggested if row["kind"] == "range"} == {
        "items",
        "value",
    }

    events = web_events(spark, medium_dir)
    rules = make_df(spark, suggested, CHECK_RULES_SCHEMA)
    passed = run_custom_rules(events, rules, AS_OF).where("status = 'PASS'").collect()
    assert {row.rule_id for row in passed} == {
        row["rule_id"] for row in suggested if row["holds"]
    }
    # In the sample tables, missing currencies quadruple after the training period.
    assert [row["check_name"] for row in suggested if not row["holds"]] == [
        "currency_not_blank"
    ]
    is_after_cutoff = col("ingested_at") >= to_timestamp_column(TRAIN_BEFORE)
    drifted_events = events.withColumn(
        "user_pseudo_id",
        when(is_after_cutoff, "12345").otherwise(col("user_pseudo_id")),
    )
    failed = (
        run_custom_rules(drifted_events, rules, AS_OF)
        .where("status = 'FAIL'")
        .collect()
    )
    assert "user_pseudo_id_prefix" in {row.check_name for row in failed}


@pytest.mark.parametrize(("later_one_in", "holds"), [(50, True), (10, False)])
def test_suggested_rule_fails_only_when_clock_skew_rate_rises(
    spark, later_one_in, holds
):
    rows = []
    for n in range(2_800):
        ingested_at = TRAIN_BEFORE + timedelta(minutes=10 * (n - 2_100))
        clock_skew = timedelta(
            hours=48 * (n % (50 if ingested_at < TRAIN_BEFORE else later_one_in) == 0)
        )
        name = "purchase" if n < 5 else "page_view"
        overrides = {
            "event_name": name,
            "source_medium": f"c{n % 14}",
            "items": 1 if n < 5 else None,
        }
        rows.append(
            event(
                n,
                event_ts=ingested_at + clock_skew,
                ingested_at=ingested_at,
                **overrides,
            )
        )
    events = materialize(make_df(spark, rows), "test")
    suggested = suggest_quality_rules(
        events, make_df(spark, [], CHECK_RULES_SCHEMA), TRAIN_BEFORE
    )
    rules = {row.check_name: row for row in suggested.collect()}
    assert (
        rules["event_ts_not_future"].past_rate,
        rules["event_ts_not_future"].holds,
    ) == (0.02, holds)
    assert len(rules["source_medium_allowed"].accepted) == 14
    assert rules["purchase_items_not_null"].past_events == 5


def test_suggested_rules_recover_synthetic_data_constraints(spark):
    events = synthetic.generate_events(spark, 2_000, AS_OF)
    empty_rules = make_df(spark, [], CHECK_RULES_SCHEMA)
    suggested = suggest_quality_rules(
        materialize(events, "test"), empty_rules, AS_OF - timedelta(days=1)
    )
    rules = {row.check_name: row for row in suggested.collect()}
    assert rules["source_medium_allowed"].accepted == sorted(synthetic.CHANNELS)
    assert rules["purchase_transaction_id_prefix"].accepted == ["order-"]
    assert rules["event_ts_not_future"].max_value == 1
    assert all(row.holds and row.threshold_violations == 0 for row in rules.values())


@pytest.mark.parametrize(
    "query",
    [
        queries.channel_removal_effects,
        queries.purchase_value_limits,
        queries.purchase_value_estimates,
        queries.session_purchase_propensity,
        queries.missing_channel_prediction,
        queries.channel_volume_forecast,
        queries.anomalous_sessions,
        queries.suggest_quality_rules,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
