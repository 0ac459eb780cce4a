"""Tests for the models, evaluated on a holdout month."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import timedelta

import numpy as np
import pytest

from deskmill.plans.models.detractors import detractor_text_model, score_detractors
from deskmill.plans.models.repeat_contacts import repeat_contact_model
from deskmill.plans.models.volume import contact_volume_forecast
from deskmill.sources.landing import Landing
from tests.support.comparison import run_sql
from tests.support.frames import at, on, rows


def area_under_curve(predictions: Iterable[tuple[bool | None, float]]) -> float:
    """Compute ROC AUC over all pairs as the probability that a positive row outranks a negative one."""
    scores_by_label = defaultdict(list)
    for label, score in predictions:
        scores_by_label[label].append(score)
    return float(
        (
            np.sign(
                np.subtract.outer(scores_by_label[True], scores_by_label[False])
            ).mean()
            + 1
        )
        / 2
    )


def test_repeat_contact_auc_is_comparable_to_historical_rate_baseline(
    spark, sample_dir
):
    contacts = run_sql(
        r"""WITH contacts AS (
            SELECT *, right(trim(phone, ' '), 9) AS number,
                coalesce(lead(start_at) OVER (PARTITION BY number ORDER BY start_at, line_no)
                    <= start_at + INTERVAL 24 HOUR, false) AS repeated
            FROM traffic
            WHERE feed = 'ATENDIDA' AND start_at IS NOT NULL AND number SIMILAR TO '\d{9}' AND number <> '600000417'
        )
        SELECT line_no, repeated,
            avg(repeated::INT) FILTER (start_at < '2026-05-31') OVER (PARTITION BY business_result) AS share
        FROM contacts QUALIFY start_at >= '2026-06-01' ORDER BY line_no""",
        sample_dir,
    ).to_pylist()
    predictions = rows(repeat_contact_model(spark, sample_dir))
    assert [row[:2] for row in predictions] == [
        (row["line_no"], row["repeated"]) for row in contacts
    ]
    baseline_auc = area_under_curve(
        (row["repeated"], row["share"] or 0) for row in contacts
    )
    assert area_under_curve(row[1:] for row in predictions) >= baseline_auc - 0.04
    assert rows(repeat_contact_model(spark, sample_dir)) == predictions


def test_detractor_text_model_meets_auc_threshold(spark, sample_dir, warehouse):
    predictions = rows(detractor_text_model(spark, sample_dir))
    metrics = score_detractors(
        Landing(spark, sample_dir), warehouse, since=on("2026-06-01")
    )
    assert rows(warehouse.table("detractor_risks").read()) == predictions
    assert area_under_curve(row[1:] for row in predictions) == pytest.approx(
        metrics["auc"], abs=0.01
    )
    assert metrics["auc"] >= 0.75


def test_detractor_risk_is_case_insensitive_and_has_no_label_leakage(spark, land):
    def make_answer(survey_id: int, day: str, verbatim: str, nps: int | None) -> dict:
        return {
            "survey_id": survey_id,
            "answered_at": at(day),
            "verbatim": verbatim,
            "nps": nps,
        }

    training_answers = [
        make_answer(1, "2026-05-01", "pésimo", 0),
        make_answer(2, "2026-05-01", "gracias", 10),
    ]
    holdout_answers = [
        make_answer(3, "2026-06-01", "PÉSIMO", 10),
        make_answer(4, "2026-06-01", "pésimo", None),
        make_answer(5, "2026-06-01", "nan", 0),
    ]
    (_, first_label, first_risk), (_, second_label, second_risk) = rows(
        detractor_text_model(
            spark, land(survey_answers=training_answers + holdout_answers).folder
        )
    )
    assert (first_label, second_label) == (False, None)
    assert 0.5 < first_risk == second_risk <= 1


def test_repeat_contact_model_scores_without_training_data(spark, land):
    landing = land(traffic=[{"start_at": at("2026-06-01 10:00"), "phone": "912345678"}])
    assert rows(repeat_contact_model(spark, landing.folder)) == [(1, False, 0.5)]


def test_forecast_trains_on_full_contact_history(spark, land):
    landing = land(traffic=[{"start_at": at("2025-06-02 10:15")}] * 50)
    nonzero_forecast_df = contact_volume_forecast(spark, landing.folder).where(
        "forecast > 0"
    )
    assert rows(nonzero_forecast_df, "hour_start", "forecast") == [
        (at(f"2026-06-{day:02d} 10:00"), 50.0) for day in (1, 8, 15, 22)
    ]


def test_forecast_is_no_worse_than_hourly_mean_baseline(spark, sample_dir):
    history = run_sql(
        """SELECT upper(pcrc) AS queue, start_at FROM traffic
        WHERE feed IN ('ATENDIDA', 'ABANDONO') AND pcrc IS NOT NULL AND start_at IS NOT NULL""",
        sample_dir,
    ).to_pylist()
    hourly_counts = Counter(
        (row["queue"], row["start_at"].replace(minute=0, second=0, microsecond=0))
        for row in history
    )
    training_counts = Counter(
        (queue, hour.weekday(), hour.hour)
        for queue, hour in hourly_counts.elements()
        if hour < at("2026-06-01")
    )
    weekday_counts = Counter(
        (on("2026-01-01") + timedelta(days=day)).weekday() for day in range(151)
    )

    forecasts = rows(contact_volume_forecast(spark, sample_dir))
    assert len(forecasts) == 672 * len({queue for queue, _, _ in training_counts})
    model_sse = baseline_sse = 0
    for queue, hour, actual, forecast in forecasts:
        assert actual == hourly_counts[queue, hour] and forecast >= 0
        model_sse += (actual - forecast) ** 2
        baseline_sse += (
            actual
            - training_counts[queue, hour.weekday(), hour.hour]
            / weekday_counts[hour.weekday()]
        ) ** 2
    assert model_sse <= baseline_sse
