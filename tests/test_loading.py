"""End-to-end tests of target state after successful, blocked, interrupted and repeated loads."""

import logging
import re
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pytest

from rollbook.plans.audit import (
    audit_target,
    create_target_tables,
    rejoin_students,
    verify_students,
)
from rollbook.plans.cleaning import clean_students
from rollbook.plans.enrolment_files import load_folder
from rollbook.plans.etl import (
    LoadBlockedError,
    load_recovered_students,
    run_load,
    summarize_target,
)
from rollbook.plans.explore import explore
from rollbook.plans.incremental import (
    MergedStudentStore,
    append_new_students,
    append_students,
)
from rollbook.plans.load_log import run_logged_load
from rollbook.plans.migration import migrate_legacy_students
from rollbook.plans.recovery import load_sound_rows, repair_from_prior_extract
from rollbook.runtime import new_scratch_path
from rollbook.sources import files, staging
from rollbook.sources.store import ParquetStore
from rollbook.students import cleaning, extracts
from rollbook.students.publishing import (
    CleanExtract,
    publish_students,
    read_table,
    build_student_tables,
)
from rollbook.students.schemas import QUARANTINE_TABLE, STUDENT_TABLES, TARGET_SCHEMAS
from tests.support import (
    assert_rows,
    assert_same,
    change,
    create_changes_df,
    get_physical_plan,
    to_sorted_rows,
    student,
    create_students_df,
    write_data_folder,
)

FEBRUARY = datetime(2024, 2, 1, tzinfo=UTC)
MARCH = datetime(2024, 3, 1, tzinfo=UTC)


class FailingStore(ParquetStore):
    """Store that raises ConnectionError on every table write after the first `max_writes`."""

    def __init__(self, store: ParquetStore, max_writes: int):
        super().__init__(store.spark, store.location)
        self.allowed, self.attempts = max_writes, count()

    def _write(self, name, df, mode):
        if next(self.attempts) >= self.allowed:
            raise ConnectionError(name)
        super()._write(name, df, mode)


class LossyStore(ParquetStore):
    """Store that simulates data loss by persisting only one row per write."""

    def _write(self, name, df, mode):
        super()._write(name, df.limit(1), mode)


@pytest.fixture
def extract_of(spark, tmp_path):
    """Return an extract factory. Each call overwrites the same source folder."""

    def build_extract(*rows):
        return extracts.current(
            spark, write_data_folder(tmp_path / "source", raw_students=rows)
        )

    return build_extract


@pytest.fixture
def own_staging(spark, monkeypatch):
    """Use an isolated staging folder, since the session's is shared with other applications."""
    folder = new_scratch_path(spark, "test")
    monkeypatch.setattr(staging, "shared_folder", lambda _: folder)
    return f"{folder}/staging"


def read_part_files(store):
    return {path: path.read_bytes() for path in Path(store.location).rglob("part-*")}


def assert_target_summary(target, clean_uuids, quarantined_uuids, loaded_at):
    student_totals = (len(clean_uuids), sum(clean_uuids))
    assert_rows(
        summarize_target(target),
        [
            ("student_information", *student_totals, loaded_at, loaded_at),
            ("student_details", *student_totals, None, None),
            ("student_studies", *student_totals, None, None),
            ("student_contact", *student_totals, None, None),
            ("course_info", 3, 6, None, None),
            ("job_info", 2, 3, None, None),
            (
                QUARANTINE_TABLE,
                len(quarantined_uuids),
                sum(quarantined_uuids),
                loaded_at,
                loaded_at,
            ),
        ],
    )


def test_tables_are_written_with_declared_schemas(extract_of, target):
    run_load(extract_of(student()), target, MARCH)
    assert {
        name: target.read(name).schema for name in target.table_names()
    } == TARGET_SCHEMAS
    assert len(list(Path(target.path("course_info")).glob("part-*"))) == 1


@pytest.mark.parametrize(
    ("rows", "failed"),
    [
        (
            [student(time_spent_hrs="-1"), student(job_id="9")],
            {"non_negative", "foreign_key"},
        ),
        ([student(sex=None)], {"has_minimum"}),
        ([], {"has_minimum"}),
    ],
)
def test_failed_quality_gate_reports_all_errors_and_leaves_target_unchanged(
    extract_of, target, rows, failed
):
    run_load(extract_of(student(1), student(2, sex=None)), target, FEBRUARY)
    files_before = read_part_files(target)
    with pytest.raises(LoadBlockedError) as exc_info:
        run_load(extract_of(*rows), target, MARCH)
    assert {finding.check_name for finding in exc_info.value.report.errors} == failed
    assert read_part_files(target) == files_before


def test_warnings_and_unexpected_or_missing_tables_do_not_block_load(
    spark, extract_of, target, caplog
):
    target.overwrite("backup", spark.range(3))
    with caplog.at_level(logging.WARNING):
        report = run_load(extract_of(student(num_course_taken="-1")), target, MARCH)
    assert len(report.warnings) == 1
    assert "unexpected in the target: backup" in caplog.text
    assert "missing in the target: course_info" in caplog.text
    assert target.read("backup").count() == 3


def test_interrupted_load_resumes_from_validated_staged_rows(
    spark, extract_of, target, own_staging
):
    run_load(extract_of(student(1), student(2, sex=None)), target, FEBRUARY)
    with pytest.raises(ConnectionError):
        run_load(
            extract_of(student(5), student(6, sex=None)), FailingStore(target, 3), MARCH
        )

    updated_extract = extract_of(student(8), student(9, sex=None))
    run_load(updated_extract, target, MARCH)
    assert_target_summary(target, [5], [6], MARCH)
    assert len(staging.list_released_areas(spark)) == 1

    run_load(updated_extract, target, MARCH)
    assert_target_summary(target, [8], [9], MARCH)


def test_completed_load_cleans_up_staging(spark, extract_of, target, own_staging):
    run_load(extract_of(student()), target, MARCH)
    assert files.exists(spark, own_staging)
    assert files.list_names(spark, own_staging) == []


def test_table_creation_and_audit_preserve_existing_tables(spark, target):
    target.overwrite_all({"job_info": spark.range(2), "Backup": spark.range(3)})
    files_before = read_part_files(target)
    audit_df = audit_target(target)
    assert_rows(
        audit_df.filter("status != 'missing'"),
        [("job_info", "present", None, 2), ("backup", "unexpected", "warn", 3)],
    )
    assert audit_df.count() == 8

    schema_report_df = create_target_tables(target)
    assert_rows(
        schema_report_df.filter("NOT created"),
        [("job_info", "id", 1, "bigint", False, 2)],
    )
    assert schema_report_df.filter("created AND row_count = 0").count() == 36
    assert files_before.items() <= read_part_files(target).items()


def test_verify_counts_missing_and_extra_rows_including_duplicates(spark, target):
    def create_students_with_hours(*values):
        return create_students_df(
            spark, [student(time_spent_hrs=value) for value in values]
        )

    publish_students(
        create_students_with_hours("NaN", "-0.0", "x", "5", "7", "7"), target, MARCH
    )
    diff_df = verify_students(
        cleaning.clean(create_students_with_hours("NaN", "0", "", "5", "5")),
        {"t": target},
    )
    assert_rows(
        diff_df.filter("table_name = 'student_studies'"),
        [("t", "student_studies", 5, 6, 1, 2, False)],
    )


def test_rejoin_restores_students_and_nulls_only_ambiguous_columns(spark, target):
    unique_df = create_students_df(spark, [student(1, time_spent_hrs="NaN", dob="?")])
    duplicate_key_df = create_students_df(spark, [student(2), student(2, sex="M")])
    publish_students(unique_df.union(duplicate_key_df), target, MARCH)
    rejoined_df = rejoin_students(target)
    assert_same(
        rejoined_df.filter("uuid = 1").drop("source_rows", "ambiguous"),
        cleaning.clean(unique_df),
    )
    assert_rows(
        rejoined_df.filter("uuid = 2").select(
            "name", "dob", "sex", "source_rows", "ambiguous"
        ),
        [("Ann Lee", None, None, 2, True)],
    )


def test_explore_loads_and_profiles_invalid_rows(extract_of, target):
    exploration = explore(
        extract_of(student(1, dob="?"), student(2, sex=None)), target, MARCH
    )
    assert_rows(target.read("student_details").select("uuid", "birthdate"), [(1, None)])
    assert_rows(exploration.students_per_path, [(2, 1)])
    assert_rows(exploration.rows_per_job_id, [(1, 2, 1), (2, 1, 1)])
    assert_rows(
        exploration.missing_counts.filter("missing > 0").select(
            "table_name", "column_name"
        ),
        [
            ("parsed", "sex"),
            ("quarantined", "sex"),
            ("clean", "dob"),
            ("clean", "birth_year"),
        ],
    )


def test_rejected_rows_are_stored_with_raw_values(extract_of, target):
    invalid_row = student(2, dob="1990-02-30", job_id="9", time_spent_hrs="-1")
    extract = extract_of(
        student(1, num_course_taken="-1"), invalid_row, student(3, sex=None)
    )
    validation_df = load_sound_rows(extract, target, MARCH)
    assert_rows(
        validation_df.select("uuid", "accepted", "warned"),
        [(1, True, True), (2, False, False)],
    )
    assert_rows(
        target.read("rejected_students"),
        [(*invalid_row, "null_dob,negative_hours,unknown_job", MARCH)],
    )
    assert_rows(target.read(QUARANTINE_TABLE).select("uuid", "job_id"), [(3, "1.0")])
    for name in STUDENT_TABLES:
        assert_rows(target.read(name).select("uuid"), [(1,)])


@pytest.mark.parametrize("load", [explore, load_sound_rows])
def test_load_raises_on_target_data_loss(spark, extract_of, target, load):
    with pytest.raises(RuntimeError):
        load(
            extract_of(student(1), student(2)),
            LossyStore(spark, target.location),
            MARCH,
        )


def test_repair_separates_recovered_and_quarantined_rows(spark, tmp_path, target):
    folder = write_data_folder(
        tmp_path / "source",
        raw_students=[student(1, sex=None), student(2, sex=None), student(3)],
        prior_students=[
            student(1, sex="M"),
            student(1, sex=None),
            student(2),
            student(2, sex="M"),
        ],
    )
    repair_from_prior_extract(spark, folder, target)
    assert_rows(target.read("recovered_students").select("uuid", "sex"), [(1, "M")])
    assert_rows(target.read(QUARANTINE_TABLE).select("uuid", "sex"), [(2, None)])


def test_append_retry_after_partial_write_adds_only_missing_rows(spark, target):
    publish_students(
        create_students_df(spark, [student(1), student(2, sex=None)]), target, FEBRUARY
    )
    files_before = read_part_files(target)
    raw_df = create_students_df(
        spark, [student(1, name="New"), student(2), student(3), student(3)]
    )

    with pytest.raises(ConnectionError):
        append_students(raw_df, FailingStore(target, 1), MARCH)
    partial_tables = build_student_tables(
        cleaning.clean(create_students_df(spark, [student(3)])), MARCH
    )
    for name, df in partial_tables.items():
        if read_table(target, name).count() == 1:
            target.append(name, df)

    for _ in range(2):
        append_students(raw_df, target, MARCH)
        for name in STUDENT_TABLES:
            assert_rows(
                read_table(target, name).select("uuid"), [(1,), (2,), (3,), (3,)]
            )
    assert files_before.items() <= read_part_files(target).items()


def assert_student_uuids(target, uuids):
    for name in STUDENT_TABLES:
        assert_rows(
            read_table(target, name).select("uuid"), [(uuid,) for uuid in uuids]
        )


@pytest.mark.parametrize("writes", [0, 4, 5, 8])
def test_interrupted_initial_load_or_append_resumes_without_data_loss(
    spark, tmp_path, target, writes
):
    folder = write_data_folder(
        tmp_path / "source",
        prior_students=[student(1), student(2)],
        raw_students=[student(2), student(3)],
    )
    with pytest.raises(ConnectionError):
        append_new_students(spark, folder, FailingStore(target, writes))
    append_new_students(spark, folder, target)
    assert_student_uuids(target, [1, 2, 3])


def test_staged_columns_are_pruned_per_student_table(extract_of):
    tables = CleanExtract.of(extract_of(student())).stored().target_tables(MARCH)
    for name in ("student_details", "student_studies"):
        read_schema = re.search(
            r"ReadSchema: struct<(.*)>", get_physical_plan(tables[name])
        )[1]
        assert re.findall(r"(\w+):", read_schema) == [*STUDENT_TABLES[name], "complete"]


def test_clean_students_quarantines_incomplete_rows(spark, tmp_path, target):
    folder = write_data_folder(
        tmp_path / "source", raw_students=[student(1), student(2, sex=None)]
    )
    assert_rows(
        clean_students(spark, folder, target).select("uuid", "job_id"), [(1, 1)]
    )
    assert_rows(target.read(QUARANTINE_TABLE).select("uuid", "job_id"), [(2, "1.0")])


def test_only_valid_recovered_students_are_loaded(spark, tmp_path, target):
    incomplete_rows = [
        student(2, sex=None),
        student(3, job_id=None),
        student(4, dob=None),
    ]
    folder = write_data_folder(
        tmp_path / "source",
        raw_students=[student(1), *incomplete_rows],
        prior_students=[student(2, sex="M"), student(3, job_id="99")],
    )
    loaded_df = load_recovered_students(spark, folder, target, MARCH)
    assert_rows(
        loaded_df.select("uuid", "sex", "recovered"), [(1, "F", False), (2, "M", True)]
    )
    assert_target_summary(target, [1, 2], [3, 4], MARCH)
    assert_rows(
        target.read(QUARANTINE_TABLE).select("uuid", "job_id"), [(3, None), (4, "1.0")]
    )


def test_load_log_identifies_run_that_wrote_target(spark, extract_of, tmp_path, target):
    report_store = ParquetStore(spark, str(tmp_path / "reports"))
    assert run_logged_load(
        extract_of(student(1), student(2, sex=None)), target, report_store
    ).passed
    assert not run_logged_load(
        extract_of(student(job_id="9")), target, report_store
    ).passed
    log_df = report_store.read("load_log")
    assert_rows(
        log_df.drop("started_at", "ended_at", "loaded_at"),
        [(1, "loaded", 0, 1, 1, 1, 1, True), (2, "blocked", 1, 1, 0, 1, 1, False)],
    )
    [(started_at,)] = to_sorted_rows(log_df.filter("run_no = 1").select("started_at"))
    assert_target_summary(target, [1], [2], started_at)


def test_files_are_loaded_exactly_once_across_failures_and_reruns(
    extract_of, tmp_path, target
):
    def make_csv_line(uuid, sex="F", job_id=1):
        contact_info = (
            '"{""email"": ""a@mail.test"", ""mailing_address"": ""a,b,c,1""}"'
        )
        return f"{uuid},Ann,1990,{sex},{contact_info},{job_id},2,3,4\n"

    folder, lookups = tmp_path / "csv", extract_of()
    folder.mkdir()
    (folder / "a.csv").write_text(
        f"{make_csv_line(1)}\n{make_csv_line(2, sex='')}{make_csv_line(3, job_id=9)}cut off\n"
    )
    with pytest.raises(ConnectionError):
        load_folder(str(folder), lookups, FailingStore(target, 4), MARCH)
    (folder / "b c.csv").write_text(make_csv_line(1) + make_csv_line(5))
    for _ in range(2):
        ledger_df = load_folder(str(folder), lookups, target, MARCH)
        assert_rows(
            ledger_df,
            [("a.csv", 5, 1, 1, 1, 1, 1, 1), ("b c.csv", 2, 0, 0, 0, 0, 2, 6)],
        )
    assert_student_uuids(target, [1, 1, 5])
    assert_rows(target.read(QUARANTINE_TABLE).select("uuid"), [(2,)])
    assert_rows(target.read("malformed_lines"), [("a.csv", "cut off")])
    rejected_df = target.read("rejected_students").select(
        "file_name", "uuid", "reasons"
    )
    assert_rows(rejected_df, [("a.csv", 3, "unknown_job")])


def test_resumed_migration_accounts_for_each_legacy_row_exactly_once(
    spark, tmp_path, target
):
    similar_name_rows = [
        student(2, name="Bo Chan"),
        student(3, name="Bo Chen", sex=None),
    ]
    folder = write_data_folder(
        tmp_path / "source",
        raw_students=[student(1), *similar_name_rows],
        legacy_students=[
            student(11, name="Anne Lee"),
            student(12, name="Bo Chin"),
            student(13, name="Unsound", job_id="9"),
            student(1, name="Same Number"),
            *[student(15, name="Newcomer")] * 2,
            student(15, name="Newcomer", sex=None),
            student(None),
        ],
    )
    with pytest.raises(ConnectionError):
        migrate_legacy_students(spark, folder, FailingStore(target, 12))
    assert_rows(
        migrate_legacy_students(spark, folder, target),
        [
            (11, "matched", 1, 1, 0),
            (12, "ambiguous", None, 2, 0),
            (13, "rejected", None, 0, 0),
            (1, "id_taken", None, 0, 0),
            (15, "added", 15, 0, 2),
        ],
    )
    assert_student_uuids(target, [1, 2, 15, 15])
    review_df = target.read("legacy_review").select("uuid")
    assert_rows(review_df, [(uuid,) for uuid in (11, 12, 13, 1, 15, None)])


def test_student_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    store = MergedStudentStore(spark, str(tmp_path))
    store.start_from(
        create_students_df(spark, [student(uuid) for uuid in (1, 1, 2, 3, 4, 4)])
    )
    initial_rows = to_sorted_rows(store.students.read())
    changes_df = create_changes_df(
        spark,
        [
            change(11, 5, uuid=1, name="Last"),
            change(12, 4, uuid=1, kind="delete"),
            change(13, 1, uuid=2, kind="delete"),
            change(14, 1, uuid=3, sex=None),
            change(15, 1, uuid=5),
            change(16, 1, uuid=None),
        ],
    )

    def fail_students_commit(spark, path, original_touch=files.touch):
        if "/students/" in path:
            raise ConnectionError(path)
        original_touch(spark, path)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "touch", fail_students_commit)
        store.merge(changes_df)
    assert to_sorted_rows(store.students.read()) == initial_rows

    for _ in range(2):
        store.merge(changes_df)
        assert_rows(
            store.students.read().select("uuid", "name", "change_id"),
            [
                (1, "Last", 11),
                (4, "Ann Lee", None),
                (4, "Ann Lee", None),
                (5, "Ann Lee", 15),
            ],
        )
        assert_rows(store.quarantine.read().select("uuid", "change_id"), [(3, 14)])
