"""Approximate aggregates stay within their error bounds, and models outperform their baselines on held-out data."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest

from seatwright import ReleaseStore
from seatwright.queries import predictions, reports
from seatwright.queries.sql import load_statement
from tests import networks
from tests.comparison import query_rows
from tests.laws import rows

FORMS_TABLE = "formulario_inscricao"


@pytest.fixture(scope="module")
def sample(data_dir):
    return networks.read(data_dir("sf0.01"))


def get_regions_by_school(tables: dict) -> dict:
    return defaultdict(
        lambda: None, {row["escola_id"]: row["regiao_id"] for row in tables["escola"]}
    )


def get_signup_dates(folder: str) -> dict:
    return {
        row["id"]: row["signed_up"].date()
        for row in query_rows(load_statement("parse_signup_time"), folder)
        if row["signed_up"]
    }


def test_approx_distinct_applicants_within_tolerance(spark, data_dir, lopsided):
    for folder in (data_dir("sf0.01"), lopsided):
        tables = networks.read(folder)
        signup_dates = get_signup_dates(folder)
        cpfs_by_group = defaultdict(list)
        regions = get_regions_by_school(tables)
        for form in tables[FORMS_TABLE]:
            if form["cpf"] is not None and form["id"] in signup_dates:
                region = regions[form["escola_id"]]
                month = signup_dates[form["id"]].replace(day=1)
                for group in (
                    ("region_month", region, month),
                    ("region", region, None),
                    ("total", None, None),
                ):
                    cpfs_by_group[group].append(form["cpf"])
        actual = rows(reports.approx_distinct_applicants(spark, folder))
        assert len(actual) == len(cpfs_by_group)
        for row in actual:
            cpfs = cpfs_by_group[row["level"], row["regiao_id"], row["month"]]
            assert row["forms"] == len(cpfs)
            assert row["people"] == pytest.approx(len(set(cpfs)), rel=0.05, abs=2)


def test_approx_waiting_days_within_rank_tolerance(spark, data_dir, lopsided):
    for folder, year in ((data_dir("sf0.01"), 2026), (lopsided, 2021)):
        regions = get_regions_by_school(networks.read(folder))
        waits_by_group = defaultdict(list)
        for row in query_rows(load_statement("applicant_roster"), folder):
            waits_by_group[regions[row["escola_id"]], row["serie_id"]].append(
                (date(year, 1, 1) - row["data_inscricao"].date()).days
            )
        actual = rows(reports.approx_waiting_days(spark, folder))
        assert len(actual) == len(waits_by_group)
        for row in actual:
            waits = sorted(waits_by_group[row["regiao_id"], row["serie_id"]])
            assert row["applicants"] == len(waits)
            for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
                rank_tolerance = 0.005 * len(waits) + 1
                assert row[name] in [
                    wait
                    for rank, wait in enumerate(waits, 1)
                    if abs(rank - quantile * len(waits)) <= rank_tolerance
                ]


@pytest.fixture(scope="module")
def continuation(background, sample, lopsided, tmp_path_factory):
    def write_with_labels(label_fn):
        students = [{**row, "continua": label_fn(row)} for row in sample["aluno"]]
        return networks.write(
            tmp_path_factory.mktemp("answers"), {**sample, "aluno": students}
        )

    output_dir = str(tmp_path_factory.mktemp("quality"))
    cases = {
        "as_given": (write_with_labels(lambda row: row["continua"]), output_dir),
        "flipped": (
            write_with_labels(
                lambda row: (
                    {0: 1, 1: 0}.get(row["continua"])
                    if row["id"] % 5 == 0
                    else row["continua"]
                )
            ),
        ),
        "unanswered": (write_with_labels(lambda row: None),),
        "lopsided": (lopsided,),
    }
    futures = {
        name: background(
            lambda session, *args: rows(predictions.continuation_model(session, *args)),
            *args
        )
        for name, args in cases.items()
    }
    return lambda name: {row["id"]: row for row in futures[name].result()}, output_dir


def test_continuation_model_is_accurate_on_holdout_and_reports_metrics(
    spark, continuation, sample
):
    get_predictions, output_dir = continuation
    predicted = get_predictions("as_given")
    assert sorted(predicted) == sorted(row["id"] for row in sample["aluno"])
    held_out = [
        row for row in sample["aluno"] if predicted[row["id"]]["role"] == "test"
    ]
    assert len(held_out) == sum(
        row["id"] % 5 == 0 and row["continua"] in (0, 1) for row in sample["aluno"]
    )
    negative_scores, positive_scores = (
        [
            predicted[row["id"]]["p_continua"]
            for row in held_out
            if row["continua"] == label
        ]
        for label in (0, 1)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    ) / (len(positive_scores) * len(negative_scores))
    assert auc >= 0.64
    assert sum(negative_scores + positive_scores) / len(held_out) == pytest.approx(
        len(positive_scores) / len(held_out), abs=0.05
    )
    (metrics,) = rows(ReleaseStore(spark, output_dir).current().read("quality"))
    assert (metrics["test_rows"], metrics["auc"]) == (
        len(held_out),
        pytest.approx(auc, abs=0.002),
    )


def test_continuation_model_does_not_leak_holdout_labels(continuation):
    original = continuation[0]("as_given")
    flipped = continuation[0]("flipped")
    assert all(
        flipped[student_id]["p_continua"] == pytest.approx(row["p_continua"], abs=1e-12)
        for student_id, row in original.items()
    )


def test_continuation_model_handles_missing_labels_and_dirty_rows(continuation):
    assert {
        (row["role"], row["p_continua"])
        for row in continuation[0]("unanswered").values()
    } == {("unlabelled", 0.5)}
    assert all(
        0 < row["p_continua"] < 1 for row in continuation[0]("lopsided").values()
    )


def test_forecast_beats_mean_baseline_without_leaking_holdout_month(
    spark, data_dir, sample, tmp_path
):
    signup_dates = get_signup_dates(data_dir("sf0.01"))
    regions = get_regions_by_school(sample)
    counts = defaultdict(int)
    for form in sample[FORMS_TABLE]:
        counts[regions[form["escola_id"]], signup_dates.get(form["id"])] += 1

    forecast_rows = rows(predictions.signup_forecast(spark, data_dir("sf0.01")))
    assert len(forecast_rows) == 31 * len(sample["regiao"])
    baseline_dates = [
        day
        for day in set(signup_dates.values())
        if date(2024, 12, 1) <= day < date(2025, 12, 1)
    ]
    for row in forecast_rows:
        assert row["actual"] == counts[row["regiao_id"], row["day"]]
        assert row["baseline"] == pytest.approx(
            sum(counts[row["regiao_id"], day] for day in baseline_dates) / 365
        )
    errors = {
        name: sum(abs(row[name] - row["actual"]) for row in forecast_rows)
        for name in ("forecast", "baseline")
    }
    assert errors["forecast"] <= 0.85 * errors["baseline"]

    training_forms = [
        form
        for form in sample[FORMS_TABLE]
        if signup_dates.get(form["id"], date.min) < date(2025, 12, 1)
    ]
    train_only_rows = rows(
        predictions.signup_forecast(
            spark, networks.write(tmp_path, {**sample, FORMS_TABLE: training_forms})
        )
    )
    forecasts = [
        {(row["regiao_id"], row["day"]): row["forecast"] for row in result}
        for result in (forecast_rows, train_only_rows)
    ]
    assert forecasts[0] == pytest.approx(forecasts[1], abs=1e-12)


def test_forecast_handles_sparse_or_empty_history(spark, lopsided, tmp_path):
    for folder in (
        lopsided,
        networks.write(
            tmp_path, {**networks.make_two_school_network(), FORMS_TABLE: []}
        ),
    ):
        forecast_rows = rows(predictions.signup_forecast(spark, folder))
        assert forecast_rows and all(
            math.isfinite(row["forecast"]) and row["forecast"] >= 0
            for row in forecast_rows
        )


def test_forecast_tracks_tenfold_growth(spark, tmp_path):
    days = [date(2019, 1, 1) + timedelta(n) for n in range(700)]
    signup_times = [
        day.isoformat()
        for day in days
        for _ in range(20 if day >= date(2020, 3, 1) else 2)
    ]
    forms = [
        (n, None, None, 1, 1, 2021, signup_time)
        for n, signup_time in enumerate(signup_times)
    ]
    forecast_df = predictions.signup_forecast(
        spark,
        networks.write(
            tmp_path, {**networks.make_two_school_network(), FORMS_TABLE: forms}
        ),
    )
    assert [
        row["forecast"] for row in rows(forecast_df.filter("regiao_id = 1"))
    ] == pytest.approx([20] * 31, rel=0.1)
