"""Test reports on small synthetic datasets against manually calculated results."""

from datetime import date

from rollbook.plans.history import audit_change_feed, daily_path_enrolment
from rollbook.plans.missingness import missingness_dependence
from rollbook.plans.reports import job_path_totals
from rollbook.plans.snapshots import career_path_moves
from rollbook.students.schemas import CAREER_PATH_COLUMN
from tests.support import assert_rows, change, student, write_data_folder


def student_on_path(uuid, path_id, **fields):
    return student(uuid, **{CAREER_PATH_COLUMN: path_id}, **fields)


def test_missingness_dependence_computes_pearson_chi_square(spark, tmp_path):
    """Career path is null for 3 of 4 women and 1 of 4 men, so each cell is 1 off the expected count of 2."""
    women = [student_on_path(1, None)] * 3 + [student_on_path(2, "1")]
    men = [student_on_path(3, None, sex="M")] + [student_on_path(4, "1", sex="M")] * 3
    data_dir = write_data_folder(
        tmp_path, raw_students=[*women, *men, student(5, sex=None)]
    )
    assert_rows(
        missingness_dependence(spark, data_dir)
        .filter("dimension = 'sex'")
        .drop("dimension"),
        [
            (CAREER_PATH_COLUMN, 8, 2, 2.0, 0.5),
            ("num_course_taken", 8, 2, None, None),
            ("time_spent_hrs", 8, 2, None, None),
            ("email_address", 8, 2, None, None),
        ],
    )


def test_daily_enrolment_carries_forward_and_uses_latest_change_per_day(
    spark, tmp_path
):
    feed = [
        change(1, 1, uuid=1, **{CAREER_PATH_COLUMN: "2"}),
        change(2, 23, uuid=1, **{CAREER_PATH_COLUMN: "3"}),
        change(3, 50, uuid=2, kind="delete"),
        change(4, 51, uuid=9, **{CAREER_PATH_COLUMN: "3"}),
        change(5, 80, uuid=1, sex=None),
    ]
    students = [
        student_on_path(1, "1"),
        student_on_path(2, "1"),
        student_on_path(2, "2"),
        student_on_path(3, "2"),
    ]
    data_dir = write_data_folder(tmp_path, raw_students=students, student_changes=feed)
    daily_counts = [
        (1, 1, 1),
        (1, 2, 1),
        (1, 3, 1),
        (3, 2, 1),
        (3, 3, 2),
        (4, 2, 1),
        (4, 3, 1),
    ]
    expected = [
        (date(2024, 3, day), path_id, count) for day, path_id, count in daily_counts
    ]
    assert_rows(daily_path_enrolment(spark, data_dir), expected)


def test_totals_by_job_and_path(spark, tmp_path):
    students = [
        student_on_path(1, "1", time_spent_hrs="10"),
        student_on_path(1, "1", time_spent_hrs="20"),
        student_on_path(2, "1", job_id="2", time_spent_hrs="60"),
        student_on_path(3, "2", job_id="9", time_spent_hrs="NaN"),
    ]
    assert_rows(
        job_path_totals(spark, write_data_folder(tmp_path, raw_students=students)),
        [
            ("job_and_path", "lab", 1, 2, 1, 50_000.0, 15.0),
            ("job_and_path", "shop", 1, 1, 1, 40_000.0, 60.0),
            ("job_and_path", None, 2, 1, 1, None, None),
            ("job", "lab", None, 2, 1, 50_000.0, 15.0),
            ("job", "shop", None, 1, 1, 40_000.0, 60.0),
            ("job", None, None, 1, 1, None, None),
            ("path", None, 1, 3, 2, 140_000 / 3, 30.0),
            ("path", None, 2, 1, 1, None, None),
            ("all", None, None, 4, 3, 140_000 / 3, 30.0),
        ],
    )


def test_counts_career_path_transitions(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        prior_students=[student_on_path(uuid, "1") for uuid in (1, 2, 3, 4, 4)],
        raw_students=[
            student_on_path(1, "1"),
            student_on_path(1, "3"),
            *(student_on_path(n, "2") for n in (2, 3, 5)),
        ],
    )
    assert_rows(
        career_path_moves(spark, data_dir),
        [(1, 1, 1, 0.25), (1, 2, 2, 0.5), (1, None, 1, 0.25), (None, 2, 1, 1.0)],
    )


def test_change_feed_audit_flags_invalid_changes(spark, tmp_path):
    feed = [
        change(1, 1, kind="insert"),
        change(2, 2, kind="delete"),
        change(4, 3, kind="update"),
        change(3, 3, kind="delete"),
        change(5, 4, kind="update"),
        change(6, 1, uuid=2),
        change(7, 1, uuid=3, kind="insert"),
        change(8, 1, uuid=None),
    ]
    data_dir = write_data_folder(
        tmp_path, raw_students=[student(sex=None)], student_changes=feed * 2
    )
    assert_rows(
        audit_change_feed(spark, data_dir).select(
            "change_id", "fault", "previous_change_id"
        ),
        [
            (1, "insert_of_existing", None),
            (3, "delete_of_absent", 2),
            (4, "update_of_absent", 3),
            (6, "update_of_absent", None),
            (8, "no_uuid", None),
        ],
    )
