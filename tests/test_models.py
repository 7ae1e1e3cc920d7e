"""Test that ML jobs beat their baselines on holdout data without label leakage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from rollbook.models.imputation import train_career_path_model, train_study_hours_model
from rollbook.models.missing_path import train_missing_path_model
from rollbook.models.segments import train_segment_model
from rollbook.models.suspects import score_suspect_records
from rollbook.sql import with_cleaning_stages
from rollbook.students import cleaning, extracts
from rollbook.students.schemas import HOURS_COLUMN, CAREER_PATH_COLUMN
from tests.support import (
    assert_rows,
    make_contact_json,
    data_folder,
    to_sorted_rows,
    run_sql,
    student,
    create_students_df,
    write_data_folder,
)


@pytest.fixture(scope="module")
def extract(spark):
    return extracts.current(spark, data_folder("sf0.01"))


def run_reference_query(query):
    return to_sorted_rows(run_sql(with_cleaning_stages(query), data_folder("sf0.01")))


def overwrite_holdout_values(raw_df, column, value):
    return raw_df.withColumn(
        column, F.when(F.col("uuid") % 5 == 0, value).otherwise(F.col(column))
    )


def assert_same_predictions(left_model, right_model, column):
    left_rows, right_rows = (
        sorted(model.rows.select("uuid", column).collect())
        for model in (left_model, right_model)
    )
    np.testing.assert_allclose(left_rows, right_rows, rtol=1e-6)


def test_missing_path_model_beats_birth_decade_baseline(extract):
    model = train_missing_path_model(extract.students(), extract.jobs())
    predictions = model.rows.toPandas()
    holdout = predictions[predictions.held_out]
    log_loss = -np.log(
        np.where(holdout.path_missing, holdout.probability, 1 - holdout.probability)
    ).mean()
    [(row_count, baseline)] = run_reference_query("""
        SELECT count(*), -avg(ln(if(missing, rate, 1 - rate))) FILTER (uuid % 5 = 0)
        FROM (SELECT uuid, as_text.current_career_path_id IS NULL AS missing,
                (count(*) FILTER (missing AND uuid % 5 != 0) OVER decade + 1)
                / (count(*) FILTER (uuid % 5 != 0) OVER decade + 2) AS rate
              FROM current_typed WHERE uuid IS NOT NULL
              WINDOW decade AS (PARTITION BY birth_year // 10))""")

    assert (
        len(predictions) == row_count
        and predictions.probability.between(0, 1, inclusive="neither").all()
    )
    assert log_loss < baseline
    assert_rows(
        model.reports["missing_path_log_loss"],
        [(len(holdout), float(log_loss), baseline)],
    )
    odds_ratios = {
        row[:2]: row.odds_ratio
        for row in model.reports["missing_path_effects"].collect()
    }
    assert odds_ratios["birth_decade", "1950"] > odds_ratios["birth_decade", "2000"]

    masked_model = train_missing_path_model(
        overwrite_holdout_values(extract.students(), CAREER_PATH_COLUMN, None),
        extract.jobs(),
    )
    assert_same_predictions(model, masked_model, "probability")


def test_study_hours_model_beats_course_count_baseline(extract):
    model = train_study_hours_model(extract.students(), extract.courses())
    predictions = model.rows.toPandas()
    holdout = predictions[predictions.held_out].dropna()
    mae = (holdout.observed_hours - holdout.predicted_hours).abs().mean()
    [(baseline,)] = run_reference_query(
        """
        SELECT avg(abs(hours - coalesce(per_count, overall))) FILTER (uuid % 5 = 0)
        FROM (SELECT uuid, time_spent_hrs::DOUBLE AS hours,
                median(hours) FILTER (uuid % 5 != 0) OVER (PARTITION BY num_course_taken) per_count,
                median(hours) FILTER (uuid % 5 != 0) OVER () AS overall
              FROM current_typed WHERE isfinite(time_spent_hrs) AND time_spent_hrs >= 0)"""
    )

    assert mae < baseline
    assert (
        np.isfinite(predictions.predicted_hours).all()
        and (predictions.predicted_hours >= 0).all()
    )
    assert predictions.filled_hours.equals(
        predictions.observed_hours.astype(float).fillna(predictions.predicted_hours)
    )
    report = model.reports["study_hours_error"].first()
    assert tuple(report) == pytest.approx((len(holdout), mae, baseline), rel=1e-9)

    masked_model = train_study_hours_model(
        overwrite_holdout_values(extract.students(), HOURS_COLUMN, "9999"),
        extract.courses(),
    )
    assert_same_predictions(model, masked_model, "predicted_hours")


def test_career_path_model_beats_per_job_baseline(extract):
    lookups = extract.courses(), extract.jobs()
    model = train_career_path_model(extract.students(), *lookups)
    predictions = model.rows.toPandas()
    holdout = predictions[predictions.held_out].dropna()
    accuracy = (holdout.observed_path_id == holdout.predicted_path_id).mean()
    [(baseline,)] = run_reference_query("""
        WITH known AS (SELECT uuid % 5 = 0 AS held, job_id, current_career_path_id AS path
                       FROM current_typed SEMI JOIN raw_courses
                       ON career_path_id = current_career_path_id)
        SELECT avg((path = coalesce(
            (SELECT path FROM known AS t WHERE NOT held AND t.job_id IS NOT DISTINCT FROM h.job_id
             GROUP BY path ORDER BY count(*) DESC, path LIMIT 1),
            (SELECT path FROM known WHERE NOT held
             GROUP BY path ORDER BY count(*) DESC, path LIMIT 1)))::INTEGER)
        FROM known AS h WHERE held""")

    assert accuracy > baseline
    assert predictions.predicted_path_id.isin(
        predictions[~predictions.held_out].observed_path_id.dropna()
    ).all()
    assert_rows(
        model.reports["career_path_accuracy"],
        [(len(holdout), float(accuracy), baseline)],
    )

    masked_model = train_career_path_model(
        overwrite_holdout_values(extract.students(), CAREER_PATH_COLUMN, "41"), *lookups
    )
    assert_same_predictions(model, masked_model, "predicted_path_id")


def test_models_learn_from_rare_categories(spark):
    jobs_df = spark.range(2001).selectExpr(
        "id AS job_id", "string(id) AS job_category", "1L AS pay"
    )
    courses_df = spark.range(7).selectExpr("id AS career_path_id")
    rows = [
        student(n, job_id=str(n // 5), **{CAREER_PATH_COLUMN: str(n // 5 % 7)})
        for n in range(5 * 2001)
    ]
    raw_df = create_students_df(spark, rows)
    accuracy_df = train_career_path_model(raw_df, courses_df, jobs_df).reports[
        "career_path_accuracy"
    ]
    assert_rows(accuracy_df, [(2001, 1.0, 1.0)])

    missing_by_job_df = raw_df.withColumn(
        CAREER_PATH_COLUMN,
        F.expr(f"if(int(job_id) % 2 = 0, NULL, {CAREER_PATH_COLUMN})"),
    )
    predictions_df = train_missing_path_model(missing_by_job_df, jobs_df).rows
    assert predictions_df.where("(probability > 0.5) != path_missing").isEmpty()


def test_skips_imputation_without_training_rows(spark, extract):
    raw_df = create_students_df(
        spark,
        [student(5), student(1, time_spent_hrs="-1", **{CAREER_PATH_COLUMN: "999"})],
    )
    hours_df = train_study_hours_model(raw_df, extract.courses()).reported()
    assert_rows(hours_df, [(5, True, 12.5, None, 12.5), (1, False, None, None, None)])
    paths_df = train_career_path_model(
        raw_df, extract.courses(), extract.jobs()
    ).reported()
    assert_rows(paths_df, [(5, True, 2, None), (1, False, None, None)])


def test_models_train_on_single_row(spark, extract, target):
    raw_df = create_students_df(spark, [student(1), (5, *[None] * 8)])
    hours_df = train_study_hours_model(raw_df, extract.courses()).reported(target)
    assert_rows(hours_df.select("predicted_hours"), [(12.5,), (12.5,)])
    paths_df = train_career_path_model(
        raw_df, extract.courses(), extract.jobs()
    ).reported(target)
    assert_rows(paths_df.select("predicted_path_id"), [(2,), (2,)])
    predictions = train_missing_path_model(raw_df, extract.jobs()).rows.collect()
    assert [0 < row.probability < 0.5 for row in predictions] == [True, True]
    assert target.table_names() == ["career_path_accuracy", "study_hours_error"]


def test_segments_converge_with_lower_inertia_than_hours_quartiles(extract):
    model = train_segment_model(cleaning.clean(extract.students()))
    predictions = model.rows.toPandas()
    hours = predictions.time_spent_hrs.astype(float)
    features = np.column_stack(
        [predictions.birth_year, predictions.num_course_taken, np.log1p(hours)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_centroids(labels):
        return np.array([features[labels == label].mean(axis=0) for label in range(4)])

    def compute_inertia(labels):
        return ((features - compute_centroids(labels)[labels]) ** 2).sum()

    segments = predictions.segment.to_numpy() - 1
    segment_sizes = np.bincount(segments)
    nearest_segments = (
        ((features[:, None] - compute_centroids(segments)) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(segment_sizes) == sorted(segment_sizes, reverse=True)
    assert (nearest_segments == segments).mean() >= 0.99
    assert compute_inertia(segments) < compute_inertia(
        np.digitize(hours, hours.quantile([0.25, 0.5, 0.75]))
    )
    np.testing.assert_allclose(
        sorted(model.reports["student_segments"].collect()),
        np.column_stack([range(1, 5), segment_sizes, compute_centroids(segments)]),
    )


@pytest.mark.parametrize("hours", [["1"], ["1", "900"], ["1", "1.001", "1.002", "900"]])
def test_up_to_four_distinct_points_get_separate_segments(spark, hours):
    raw_df = create_students_df(
        spark, [student(time_spent_hrs=value) for value in hours * 3]
    )
    assignments = (
        train_segment_model(cleaning.clean(raw_df))
        .rows.select(HOURS_COLUMN, "segment")
        .distinct()
        .collect()
    )
    assert sorted(row.segment for row in assignments) == list(range(1, len(hours) + 1))


def generate_synthetic_people(count):
    rng = random.Random(count)
    for uuid in range(count):
        given_name, surname = (
            "".join(rng.choices("abcdefghik", k=7)).title() for _ in range(2)
        )
        yield uuid, f"{given_name} {surname}", f"{surname.lower()}@mail.test"


def test_injected_anomalies_rank_first_with_expected_reasons(spark, tmp_path):
    anomalies = {
        1: ({"time_spent_hrs": "99999"}, "hours_unlike_courses"),
        2: ({"dob": "1900-01-01"}, "odd_birth_year"),
        3: ({"contact_info": make_contact_json(email="x@x.test")}, "email_unlike_name"),
        4: ({"name": "TEST 123", "sex": ""}, "odd_sex,odd_name,email_unlike_name"),
    }
    valid_non_ascii_names = {6: "タナカ ハナコ", 7: "Zoë Ångström"}
    rows = [student(999, job_id="99")]
    for uuid, latin_name, email in generate_synthetic_people(300):
        name = valid_non_ascii_names.get(uuid, latin_name)
        city_state = "Elsewhere, Iowa" if uuid == 5 else "Avon, Ohio"
        street = "1 Desk Way" if uuid >= 270 else f"{uuid} Elm St"
        base_fields = {
            "name": name,
            "contact_info": make_contact_json(f"{street}, {city_state}, 01234", email),
        }
        rows.append(student(uuid, **base_fields | anomalies.get(uuid, ({},))[0]))

    ranked_rows = score_suspect_records(
        spark, write_data_folder(tmp_path, raw_students=rows)
    ).collect()
    assert [row.rank for row in ranked_rows] == list(range(1, 301))
    assert [row.score for row in ranked_rows] == sorted(
        (row.score for row in ranked_rows), reverse=True
    )
    assert ranked_rows[0].uuid == 4
    assert {row.uuid: row.reasons for row in ranked_rows if row.score > 0} == (
        {uuid: reasons for uuid, (_, reasons) in anomalies.items()}
        | {5: "place_unlike_zipcode"}
        | dict.fromkeys(range(270, 300), "shared_address")
    )
