from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.operators.schema import (
    apply_schema_by_position,
    compare_schemas,
    conform_to_schema,
)
from rollbook.plans.cleaning import clean_students, dedup_students
from rollbook.plans.recovery import realign_address_parts
from rollbook.plans.reports import students_per_career_path
from rollbook.runtime import create_small_df
from rollbook.students import cleaning
from rollbook.students.schemas import (
    CLEAN_STUDENTS_SCHEMA,
    COURSES_SCHEMA,
    STUDENT_COLUMNS,
)
from tests.awkward_data import EDGE_CASE_VALUES
from tests.support import (
    assert_rows,
    assert_same,
    make_contact_json,
    data_folder,
    get_physical_plan,
    student,
    create_students_df,
    write_data_folder,
)


def split(spark, *rows):
    return cleaning.split(cleaning.parse(create_students_df(spark, rows)))


def test_parses_and_casts_valid_row(spark):
    clean_df, incomplete_df = split(spark, student(2**40))
    personal_fields = (2**40, "Ann Lee", date(1990, 5, 17), 1990, "F", "ann@mail.test")
    assert_rows(
        clean_df,
        [(*personal_fields, "1 Elm St", " Avon", " Ohio", 1234, 1, 6, 2, 12.5)],
    )
    assert clean_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in CLEAN_STUDENTS_SCHEMA
    ]
    assert incomplete_df.isEmpty()


def test_quarantines_incomplete_rows_without_deduplicating(spark):
    incomplete_rows = [
        student(None),
        student(2, job_id=None),
        student(2, job_id=None),
        student(3, contact_info=make_contact_json(email=None)),
        student(4, contact_info="ask at desk"),
    ]
    clean_df, incomplete_df = split(spark, *incomplete_rows)
    assert clean_df.isEmpty()
    assert_rows(
        incomplete_df.select("uuid", "zipcode"),
        [(None, " 01234"), (2, " 01234"), (2, " 01234"), (3, " 01234"), (4, None)],
    )


def test_failed_casts_become_null_and_are_not_quarantined(spark):
    clean_df, incomplete_df = split(
        spark,
        student(1, dob="1990-02-30"),
        student(2, contact_info=make_contact_json("1 Elm St, Avon")),
        student(3, job_id="", name="Nan"),
    )
    birth_date = date(1990, 5, 17)
    assert incomplete_df.isEmpty()
    assert_rows(
        clean_df.select("uuid", "dob", "birth_year", "state", "zipcode", "job_id"),
        [
            (1, None, 1990, " Ohio", 1234, 1),
            (2, birth_date, 1990, "", None, 1),
            (3, birth_date, 1990, " Ohio", 1234, None),
        ],
    )


raw_student_strategy = st.builds(
    student,
    st.sampled_from([None, 1, 2, 3]),
    **{column: st.sampled_from(values) for column, values in EDGE_CASE_VALUES.items()},
)


@given(st.lists(raw_student_strategy, min_size=30, max_size=60))
def test_split_matches_dropna_and_except_all(spark, rows):
    parsed_df = cleaning.parse(create_students_df(spark, rows)).select(*STUDENT_COLUMNS)
    clean_df, incomplete_df = split(spark, *rows)
    assert_same(clean_df, conform_to_schema(parsed_df.dropna(), CLEAN_STUDENTS_SCHEMA))
    assert_same(incomplete_df, parsed_df.exceptAll(parsed_df.dropna()))


def test_cleaning_runs_in_single_stage_and_parses_json_once(spark):
    plan = get_physical_plan(clean_students(spark, data_folder("sf0.001")))
    assert not any(operator in plan for operator in ("Exchange", "Join", "Python"))
    assert plan.count("json_tuple") == 1
    assert "PushedFilters: [IsNotNull(uuid)" in plan


def test_sorts_career_paths_with_nulls_first(spark, tmp_path):
    rows = [
        student(current_career_path_id=path_id) for path_id in ("10", "9.0", "x", "9.9")
    ]
    counts_df = students_per_career_path(
        spark, write_data_folder(tmp_path, raw_students=rows)
    )
    assert counts_df.collect() == [(None, 1), (9, 2), (10, 1)]


def test_dedup_normalizes_negative_zero(spark, tmp_path):
    rows = [
        student(uuid, time_spent_hrs=hours)
        for uuid, hours in [(1, "-0"), (1, "0"), (2, "-0")]
    ]
    deduped = dedup_students(
        spark, write_data_folder(tmp_path, raw_students=rows)
    ).collect()
    assert {(str(row.time_spent_hrs), row.copies) for row in deduped} == {
        ("0.0", 2),
        ("0.0", 1),
    }


def test_renames_and_casts_columns_by_position(spark):
    source_schema = "hours_to_complete int, `a.b` string, c string"
    source_df = create_small_df(spark, [(1, "maps", "20.0")], source_schema)
    courses_df = apply_schema_by_position(source_df, COURSES_SCHEMA)
    assert_same(courses_df, create_small_df(spark, [(1, "maps", 20)], COURSES_SCHEMA))
    with pytest.raises(ValueError, match="Expected the 3 columns"):
        apply_schema_by_position(source_df.drop("c"), COURSES_SCHEMA)


def test_compare_schemas_reports_missing_extra_and_mistyped_columns(spark):
    actual_schema = create_small_df(
        spark, [], "Career_Path_Name string, career_path_id int"
    ).schema
    statuses = {
        c.column_name: c.status for c in compare_schemas(COURSES_SCHEMA, actual_schema)
    }
    assert statuses == {
        "career_path_id": "mistyped",
        "career_path_name": "missing",
        "hours_to_complete": "missing",
        "Career_Path_Name": "extra",
    }


def test_parses_addresses_right_to_left_from_last_zip_code(spark):
    unparsed = (None, None, None, None, "unparsed")
    cases = {
        "1 Elm,Avon , Ohio, 01234": ("1 Elm", "Avon", "Ohio", "01234", "plain"),
        "1 Elm, Avon, Ohio, 01234, USA": ("1 Elm", "Avon", "Ohio", "01234", "plain"),
        "1 Elm,Flat 2, Avon, Ohio, 01234": (
            "1 Elm, Flat 2",
            "Avon",
            "Ohio",
            "01234",
            "repaired",
        ),
        "1 Elm, Avon, Ohio, 01234-5678": ("1 Elm", "Avon", "Ohio", "01234", "repaired"),
        "a,b,c,11111,22222": ("a, b", "c", "11111", "22222", "repaired"),
        "Avon, Ohio, 01234": unparsed,
        "1 Elm, Avon, Ohio, 01234\n": unparsed,
        "": unparsed,
    }
    df = create_small_df(spark, [(text,) for text in cases], "mailing_address string")
    assert_rows(
        realign_address_parts(df), [(text, *parts) for text, parts in cases.items()]
    )
