"""Test streaming jobs with out-of-order events, late duplicates and crash recovery."""

import random
from pathlib import Path

import pytest

from rollbook.sql import load_statement
from rollbook.streaming.cleaning import CleanFeed, DistinctChanges
from rollbook.streaming.current_state import LatestStudents, StudentsPerPath
from rollbook.streaming.feed import STATE_SETTINGS, read_feed
from rollbook.streaming.history import StudentHistory
from rollbook.streaming.monitoring import (
    DailyGate,
    LookupJob,
    MissingByHour,
    OrphanAlerts,
)
from rollbook.streaming.repairs import QuarantineRepairs
from rollbook.students import extracts
from rollbook.students.schemas import CHANGES_SCHEMA
from tests.awkward_data import generate_edge_case_changes
from tests.support import (
    assert_rows,
    assert_same,
    change,
    create_changes_df,
    run_sql,
    write_data_folder,
    write_parquet_table,
)

JOBS = {
    "stream_clean_students": CleanFeed,
    "stream_dedup_changes": DistinctChanges,
    "stream_upsert_students": LatestStudents,
    "stream_students_per_path": StudentsPerPath,
    "stream_missing_by_hour": MissingByHour,
    "stream_daily_gate": DailyGate,
    "stream_orphan_keys": OrphanAlerts,
    "stream_quarantine_repairs": QuarantineRepairs,
    "stream_student_history": StudentHistory,
}


def process_batch(job, *rows):
    input_dir = Path(job.folder, "inbox")
    write_parquet_table(
        input_dir / f"{len(list(input_dir.glob('*')))}.parquet", rows, CHANGES_SCHEMA
    )
    job.catch_up(read_feed(job.spark, str(input_dir)))
    return job.result()


def delete_last_commit(job):
    """Simulate a crash after the last batch is written but before it is committed to the checkpoint."""
    for commits_dir in Path(job.folder).glob("progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_ordering_duplicates_and_crash(
    spark, like_a_cluster, tmp_path, name
):
    feed = generate_edge_case_changes(random.Random(name), 300)
    data_dir = write_data_folder(tmp_path / "data", student_changes=feed)

    def restart_job():
        lookups = (
            [extracts.current(spark, data_dir)]
            if issubclass(JOBS[name], LookupJob)
            else []
        )
        return JOBS[name](spark, *lookups, str(tmp_path / "job"))

    process_batch(restart_job(), *feed[:60])
    process_batch(restart_job(), *feed[60:250])
    delete_last_commit(restart_job())
    result_df = process_batch(restart_job(), *feed[250:])

    expected = run_sql(load_statement("streaming", name), data_dir)
    assert_same(result_df.select(expected.column_names), expected)
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)


def test_interrupted_replay_can_be_retried(spark, tmp_path, monkeypatch):
    feed_df = create_changes_df(
        spark, [change(1, 0), change(1, 0), change(2, 50), change(3, 100)]
    )
    failing_job = CleanFeed(spark, str(tmp_path))

    def catch_up_then_fail(changes):
        CleanFeed.catch_up(failing_job, changes)
        raise ConnectionError

    monkeypatch.setattr(failing_job, "catch_up", catch_up_then_fail)
    with pytest.raises(ConnectionError):
        failing_job.replay(feed_df)
    assert failing_job.result().count() == 2
    replayed_df = CleanFeed(spark, str(tmp_path)).replay(feed_df)
    assert_rows(replayed_df.select("change_id"), [(1,), (1,), (2,), (3,)])


@pytest.mark.parametrize("name", JOBS)
def test_resumed_replay_processes_rows_appended_after_failure(
    spark, tmp_path, monkeypatch, name
):
    feed = generate_edge_case_changes(random.Random(name), 120)
    data_dir = write_data_folder(tmp_path / "data", student_changes=feed)
    lookups = (
        [extracts.current(spark, data_dir)] if issubclass(JOBS[name], LookupJob) else []
    )
    failing_job, resumed_job = (
        JOBS[name](spark, *lookups, str(tmp_path / "job")) for _ in range(2)
    )

    def catch_up_then_fail(changes):
        resumed_job.catch_up(changes)
        raise ConnectionError

    monkeypatch.setattr(failing_job, "catch_up", catch_up_then_fail)
    with pytest.raises(ConnectionError):
        failing_job.replay(create_changes_df(spark, feed[:70]))
    result_df = resumed_job.replay(create_changes_df(spark, feed), deliveries=1)
    expected = run_sql(load_statement("streaming", name), data_dir)
    assert_same(result_df.select(expected.column_names), expected)


def test_completed_replay_accepts_new_rows_and_rejects_feed_with_missing_row(
    spark, tmp_path
):
    def replay_changes(*change_ids):
        feed_df = create_changes_df(
            spark, [change(change_id, 0) for change_id in change_ids]
        )
        return CleanFeed(spark, str(tmp_path)).replay(feed_df).select("change_id")

    replay_changes(1, 2)
    for _ in range(2):
        assert_rows(replay_changes(1, 1, 2, 3), [(1,), (1,), (2,), (3,)])
    with pytest.raises(ValueError, match="already delivered"):
        replay_changes(1, 2, 3, 4)


def test_late_changes_split_and_merge_history_versions(spark, tmp_path):
    job = StudentHistory(spark, str(tmp_path))

    def process_and_get_versions(*rows):
        return process_batch(job, *rows).select(
            "version", "job_id", "is_current", "change_count"
        )

    assert_rows(
        process_and_get_versions(change(1, 10), change(2, 30)), [(1, 1, True, 2)]
    )
    split_versions = [(1, 1, False, 1), (2, 2, False, 1), (3, 1, True, 1)]
    assert_rows(process_and_get_versions(change(3, 20, job_id="2")), split_versions)
    merged_versions = [(1, 1, False, 2), (2, 2, False, 1), (3, 1, False, 1)]
    assert_rows(
        process_and_get_versions(change(4, 5), change(5, 40, kind="delete")),
        merged_versions,
    )


def test_incomplete_records_are_quarantined_with_raw_values(spark, tmp_path):
    job = CleanFeed(spark, str(tmp_path))
    incomplete_changes = [change(2, 0, sex=None), change(3, 0, uuid=None)]
    process_batch(job, change(1, 0), *incomplete_changes, change(4, 0, kind="delete"))
    assert_rows(
        job.quarantine().select("change_id", "job_id"), [(2, "1.0"), (3, "1.0")]
    )


def test_late_update_does_not_restore_deleted_student(spark, tmp_path):
    job = LatestStudents(spark, str(tmp_path))
    process_batch(job, change(2, 5, kind="delete"))
    latest_df = process_batch(job, change(1, 5), change(3, 4))
    assert_rows(latest_df.select("change_id", "status", "name"), [(2, "deleted", None)])


def test_path_counts_are_correct_after_each_batch(spark, tmp_path):
    job = StudentsPerPath(spark, str(tmp_path))
    assert_rows(
        process_batch(job, change(1, 1, uuid=1), change(2, 1, uuid=2)), [(2, 2)]
    )
    assert_rows(
        process_batch(job, change(3, 2, uuid=1, current_career_path_id="3")),
        [(2, 1), (3, 1)],
    )
    assert_rows(
        process_batch(job, change(4, 3, uuid=2, sex=None), change(0, 0, uuid=1)),
        [(3, 1)],
    )


def test_earliest_repair_is_selected_regardless_of_arrival_order(spark, tmp_path):
    job = QuarantineRepairs(spark, str(tmp_path))

    def process_and_get_repair(*rows):
        repairs_df = process_batch(job, *rows)
        return repairs_df.filter("change_id = 1").select(
            "repair_change_id", "repair_seconds"
        )

    assert_rows(process_and_get_repair(change(9, 71)), [])
    assert_rows(process_and_get_repair(change(1, 47, sex=None)), [(9, 24 * 3600)])
    assert_rows(process_and_get_repair(change(2, 1)), [(9, 24 * 3600)])
    assert_rows(process_and_get_repair(change(0, 47), change(5, 49)), [(5, 2 * 3600)])
