"""Tests for the models: held-out accuracy, data leakage, and scoring new rows with saved models."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pagetide import defaults
from pagetide.models import bots
from pagetide.models.forecast import forecast_hourly_pages
from pagetide.models.outliers import suspicious_creation_scores
from pagetide.models.segments import (
    Segmentation,
    build_creator_profiles,
    creator_segments,
)
from pagetide.sources.journal import get_latest_run_folder
from pagetide.sources.page_events import load_events
from tests.awkward_data import generate_edge_case_tables
from tests.builders import at, write_tables
from tests.comparing import assert_same_rows, collect_rows, run_sql


def test_classifier_separates_bots_from_humans_on_held_out_events(
    spark, sample_dir, tmp_path
):
    predictions = bots.predict_bot_flag(spark, sample_dir, target=str(tmp_path))
    rows = collect_rows(predictions)
    bot_scores, human_scores = (
        np.array([score for _, label, score, _ in rows if label is is_bot])
        for is_bot in (True, False)
    )
    roc_auc = (np.sign(bot_scores[:, None] - human_scores).mean() + 1) / 2
    assert roc_auc >= 0.85

    run_folder = get_latest_run_folder(spark, str(tmp_path))
    metrics = spark.read.parquet(f"{run_folder}/quality").first()
    assert metrics.roc_area == pytest.approx(roc_auc, abs=0.005)
    is_correct = [
        label == prediction for _, label, _, prediction in rows if label is not None
    ]
    assert metrics.accuracy == pytest.approx(np.mean(is_correct))

    rescored_df = bots.score_events(
        load_events(spark, sample_dir), f"{run_folder}/model"
    )
    assert_same_rows(
        rescored_df.join(predictions, "event_id", "left_semi"), predictions
    )


def test_retraining_on_fewer_examples_still_scores_every_event(
    spark, sample_dir, tmp_path
):
    first_run_df = bots.predict_bot_flag(
        spark, sample_dir, max_examples=0, target=str(tmp_path)
    )
    second_run_df = bots.predict_bot_flag(
        spark, sample_dir, max_examples=300, target=str(tmp_path)
    )
    assert_same_rows(second_run_df.select("event_id"), first_run_df.select("event_id"))
    assert (
        spark.read.parquet(f"{get_latest_run_folder(spark, str(tmp_path))}/quality")
        .first()
        .roc_area
        >= 0.8
    )


def test_scores_all_non_training_events_without_leaking_bot_flag_or_groups(
    spark, awkward_dir, tmp_path
):
    non_training_sql = """SELECT DISTINCT event_id, performer.user_is_bot FROM page_events
                WHERE created_at IS NULL OR created_at >= '2025-03-08' OR performer.user_is_bot IS NULL"""
    predictions = bots.predict_bot_flag(spark, awkward_dir)
    assert_same_rows(
        predictions.select("event_id", "actual_bot"),
        run_sql(non_training_sql, awkward_dir),
    )
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.5)
        for _, _, score, prediction in collect_rows(predictions)
    )

    def relabel_held_out_as_bot(event: dict) -> dict:
        is_held_out = (
            event["performer"]
            and event["created_at"]
            and event["created_at"] >= defaults.TRAIN_BEFORE
        )
        overrides = {"user_is_bot": True, "user_groups": ["bot"]}
        return (
            event | {"performer": event["performer"] | overrides}
            if is_held_out
            else event
        )

    relabeled_dir = write_tables(
        tmp_path,
        page_events=map(
            relabel_held_out_as_bot, generate_edge_case_tables()["page_events"]
        ),
    )
    assert_same_rows(
        bots.predict_bot_flag(spark, relabeled_dir).drop("actual_bot"),
        predictions.drop("actual_bot"),
    )


@pytest.mark.parametrize(
    ("flag", "probability"), [(True, 1.0), (False, 0.0), (None, 0.5)]
)
def test_training_handles_single_class_or_unlabeled_data(
    spark, tmp_path, flag, probability
):
    events = [
        {"event_id": str(n), "created_at": at(1), "performer": {"user_is_bot": flag}}
        for n in range(30)
    ]
    predictions = bots.predict_bot_flag(
        spark, write_tables(tmp_path, page_events=[*events, {"event_id": "new"}])
    )
    assert_same_rows(
        predictions.filter("event_id = 'new'").select("bot_probability"),
        [(probability,)],
    )


def test_forecast_beats_previous_day_baseline(spark, sample_dir):
    counts = Counter(
        collect_rows(
            run_sql(
                "SELECT domain, date_trunc('hour', created_at) FROM created_pages",
                sample_dir,
            )
        )
    )
    history = {key: count for key, count in counts.items() if key[1] < at(9)}
    domain_hours = [
        (domain, at(9) + timedelta(hours=n))
        for domain in {domain for domain, _ in history}
        for n in range(24)
    ]

    forecasts = forecast_hourly_pages(spark, sample_dir)
    assert_same_rows(
        forecasts.drop("forecast_pages"), [(*key, counts[key]) for key in domain_hours]
    )
    rows = collect_rows(forecasts)
    squared_error = sum((forecast - actual) ** 2 for _, _, forecast, actual in rows)
    assert squared_error < sum(
        (counts[domain, hour - timedelta(days=1)] - actual) ** 2
        for domain, hour, _, actual in rows
    )
    assert min(row[2] for row in rows) >= 0
    daily_mean = sum(history.values()) / len({hour.date() for _, hour in history})
    assert sum(row[2] for row in rows) == pytest.approx(daily_mean)


def test_forecast_learns_daily_seasonality_but_not_one_off_spike(spark, tmp_path):
    nightly_rows = [
        ("scheduled", str(n), at(day, "03:00"), True)
        for day in range(3, 9)
        for n in range(50)
    ]
    spike_rows = [("by chance", str(n), at(8, "03:00"), True) for n in range(300)]
    forecasts = forecast_hourly_pages(
        spark, write_tables(tmp_path, created_pages=nightly_rows + spike_rows)
    )
    forecasts_at_3am = dict(
        collect_rows(
            forecasts.filter(F.col("hour_start") == at(9, "03:00")).select(
                "domain", "forecast_pages"
            )
        )
    )
    assert forecasts_at_3am["scheduled"] == pytest.approx(50)
    assert forecasts_at_3am["by chance"] < 5


def test_forecast_has_no_leakage_from_forecast_day(spark, awkward_dir, tmp_path):
    history_dir = write_tables(
        tmp_path,
        created_pages=[
            row
            for row in generate_edge_case_tables()["created_pages"]
            if row[2] < at(9)
        ],
    )
    full_data_df, history_only_df = (
        forecast_hourly_pages(spark, folder) for folder in (awkward_dir, history_dir)
    )
    assert_same_rows(
        full_data_df.drop("actual_pages"), history_only_df.drop("actual_pages")
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    profiles_sql = """SELECT performer.user_id, count(*), count(DISTINCT domain),
                         count(DISTINCT date_trunc('hour', created_at)), avg((page_is_redirect IS TRUE)::INT)
                  FROM (SELECT DISTINCT * FROM page_events)
                  WHERE performer.user_id IS NOT NULL AND domain IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL"""
    segmented_df = creator_segments(spark, data_dir, target=str(tmp_path))
    assert_same_rows(segmented_df.drop("segment"), run_sql(profiles_sql, data_dir))

    rows = np.array(collect_rows(segmented_df))
    features = np.column_stack([np.log(rows[:, 1:4]), rows[:, 4]])
    labels = rows[:, 5].astype(int)
    scaled_features = (features - features.mean(0)) / features.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [scaled_features[labels == segment_id].mean(0) for segment_id in range(5)]
    )
    assert (
        ((scaled_features[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.95
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= (
        scaled_features**2
    ).sum() / 2

    saved_model = Segmentation.load(spark, str(tmp_path))
    assert_same_rows(
        saved_model.assign(build_creator_profiles(load_events(spark, data_dir))),
        segmented_df,
    )


@pytest.mark.parametrize("kinds", [1, 5, 6])
def test_segment_count_matches_distinct_profiles_up_to_limit(spark, tmp_path, kinds):
    events = [
        {
            "event_id": f"{user}-{page}",
            "domain": "a",
            "created_at": at(1),
            "performer": {"user_id": user},
        }
        for user in range(2 * kinds)
        for page in range(user % kinds + 1)
    ]
    segments = (
        creator_segments(spark, write_tables(tmp_path, page_events=events))
        .select("segment")
        .distinct()
    )
    assert_same_rows(segments, [(segment_id,) for segment_id in range(min(kinds, 5))])


def test_injected_outliers_rank_first_in_review_queue(spark, tmp_path):
    rng = random.Random(6)

    def make_normal_event(index: int, domain: str = "a", min_size: int = 2000) -> dict:
        return {
            "event_id": f"{domain}{index}",
            "domain": domain,
            "created_at": at(1 + index % 7, "10:00")
            + timedelta(minutes=rng.randrange(300)),
            "page_title": "Some_article" + "s" * rng.randrange(8),
            "rev_len": rng.randrange(min_size, 2 * min_size),
            "performer": {
                "user_id": index,
                "user_edit_count": rng.randrange(500, 2000),
                "user_is_bot": False,
            },
        }

    outlier_overrides = {
        "page_size": {"rev_len": 900_000},
        "title_symbols": {"page_title": "$$$_WIN_!!!_$$$"},
        "inexperience": {"performer": None},
    }
    events = [make_normal_event(n) for n in range(300)] + [
        make_normal_event(n, "large pages", 900_000) for n in range(300, 400)
    ]
    events += [
        make_normal_event(500 + n) | {"event_id": reason} | overrides
        for n, (reason, overrides) in enumerate(outlier_overrides.items())
    ]
    events += [
        make_normal_event(600)
        | {"event_id": f"burst {n}", "created_at": at(1, "12:00")}
        for n in range(30)
    ]
    queue = suspicious_creation_scores(
        spark, write_tables(tmp_path, page_events=events)
    )

    top_ranked_df = queue.filter(
        (F.col("domain") == "a") & (F.col("queue_position") <= 33)
    )
    expected = [(reason, reason) for reason in outlier_overrides] + [
        (f"burst {n}", "burst") for n in range(30)
    ]
    assert_same_rows(top_ranked_df.select("event_id", "main_reason"), expected)
    assert (
        queue.filter(F.col("domain") == "large pages").agg(F.max("score")).first()[0]
        < 3
    )


def test_every_event_with_domain_has_unique_queue_position(
    spark, awkward_dir, at_any_size
):
    queue = suspicious_creation_scores(spark, awkward_dir).select(
        "domain", "event_id", "score", "queue_position"
    )
    rows = sorted(collect_rows(queue), key=lambda row: (row[0], row[3]))
    events = pq.read_table(
        f"{awkward_dir}/page_events.parquet", columns=["domain", "event_id"]
    ).drop_null()
    assert sorted(row[:2] for row in rows) == sorted(set(collect_rows(events)))
    for domain in {row[0] for row in rows}:
        scores, positions = zip(*[row[2:] for row in rows if row[0] == domain])
        assert positions == tuple(range(1, len(positions) + 1))
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )
