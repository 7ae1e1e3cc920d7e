"""Validate sketch estimates and samples against exact counts."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from statistics import median

import pytest

from rollbook.operators.sketches import approx_distinct_counts, frequent_values
from rollbook.plans.history import approx_changed_students
from rollbook.plans.missingness import quarantine_review_sample
from rollbook.plans.profiles import approx_distinct_profile, approx_frequent_values
from rollbook.plans.reports import approx_hours_quantiles
from rollbook.sql import with_cleaning_stages
from tests.support import (
    assert_rows,
    change,
    data_folder,
    to_sorted_rows,
    run_sql,
    student,
    write_data_folder,
)


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


def run_exact_query(query, folder):
    return run_sql(with_cleaning_stages(query), folder)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_counts_are_within_tolerance(spark, folder):
    parsed_table = run_exact_query("SELECT * FROM current_parsed", folder)
    profile = approx_distinct_profile(spark, folder).collect()
    assert len(profile) == 14
    for name, non_null_count, approx_distinct in profile:
        values = parsed_table[name].drop_null()
        assert non_null_count == len(values)
        assert is_close(approx_distinct, len(values.unique()))


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark):
    df = spark.range(5).selectExpr("'' AS blank", "string(NULL) AS absent")
    assert_rows(approx_distinct_counts(df), [("blank", 5, 1), ("absent", 0, 0)])


def test_frequent_values_are_within_tolerance(spark, folder):
    parsed_table = run_exact_query("SELECT * FROM current_parsed", folder)
    row_count = parsed_table.num_rows
    columns = ["name", "dob", "email_address", "street", "zipcode", "job_id"]
    counts = Counter(
        (c, value) for c in columns for value in parsed_table[c].drop_null().to_pylist()
    )

    estimates = approx_frequent_values(spark, folder).collect()
    assert {row[:2] for row in estimates} >= {
        key for key in counts if counts[key] > row_count / 500
    }
    for name, value, approx_count, total_rows in estimates:
        assert total_rows == row_count and counts[name, value] >= row_count / 1000
        assert abs(approx_count - counts[name, value]) <= row_count / 1000


def test_frequent_values_handles_sketch_overflow(spark):
    value_expr = """CASE WHEN id % 49 = 0 THEN -1 WHEN id < 4300 THEN -2
                    WHEN id % 103 = 0 THEN -3 ELSE id END"""
    df = spark.range(200_000, numPartitions=5).selectExpr(f"{value_expr} AS n")
    exact_counts = dict(df.filter("n < 0").groupBy("n").count().collect())
    estimates = {
        row.frequent_value: row.approx_count
        for row in frequent_values(df, 0.02).collect()
    }
    assert estimates.keys() == {-1, -2}
    assert all(
        abs(estimates[n] - exact_counts[n]) <= 200_000 * 0.02 / 4 for n in estimates
    )


def test_hours_quantiles_are_within_rank_tolerance(spark, folder):
    query = """SELECT current_career_path_id, list(time_spent_hrs ORDER BY time_spent_hrs)
               FROM current_clean WHERE isfinite(time_spent_hrs) GROUP BY ALL"""
    hours = dict(to_sorted_rows(run_exact_query(query, folder)))
    quantiles = approx_hours_quantiles(spark, folder).collect()
    assert len(quantiles) == 6 * len(hours)
    for path_id, percentile, size, estimate in quantiles:
        assert size == len(hours[path_id])
        ranks = range(
            bisect_left(hours[path_id], estimate),
            bisect_right(hours[path_id], estimate),
        )
        assert any(
            abs(rank + 1 - size * percentile / 100) <= size / 200 + 1 for rank in ranks
        )


def assert_changed_student_estimates_close(spark, folder):
    query = "SELECT changed_at::DATE, uuid FROM student_changes WHERE uuid IS NOT NULL"
    changes = to_sorted_rows(run_sql(query, folder))
    estimates = approx_changed_students(spark, folder).collect()
    assert sorted(row.change_date for row in estimates) == sorted(
        {day for day, _ in changes}
    )
    for end_date, *window_estimates in estimates:
        for estimate, days in zip(window_estimates, (1, 7, 10_000), strict=True):
            changed_ids = {
                uuid
                for day, uuid in changes
                if end_date - timedelta(days) < day <= end_date
            }
            assert is_close(estimate, len(changed_ids))


def test_changed_student_counts_are_within_tolerance(spark, folder):
    assert_changed_student_estimates_close(spark, folder)


def test_weekly_window_spans_seven_calendar_days_with_missing_dates(spark, tmp_path):
    changes = [
        change(uuid, 24 * day, uuid) for uuid, day in enumerate([0, 6, 7, 30] * 9)
    ]
    assert_changed_student_estimates_close(
        spark, write_data_folder(tmp_path, student_changes=changes)
    )


def test_review_sample_is_uniform_and_independent_of_row_order(spark, tmp_path):
    rows = [student(uuid, sex=None) for uuid in range(400)] + [
        student(0, sex=None)
    ] * 300
    rows += [student(uuid, dob=None) for uuid in range(3)] + [student(9)]
    shuffled_rows = random.Random(0).sample(rows, len(rows))
    sample, shuffled_sample = (
        to_sorted_rows(
            quarantine_review_sample(
                spark, write_data_folder(tmp_path / name, raw_students=r)
            )
        )
        for name, r in (("one", rows), ("other", shuffled_rows))
    )
    assert sample == shuffled_sample and len(set(sample)) == len(sample)
    assert Counter(row[:2] for row in sample) == {
        ("sex", 400): 50,
        ("dob,birth_year", 3): 3,
    }
    assert 120 < median(row[2] for row in sample if row[0] == "sex") < 280
