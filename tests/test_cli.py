from datetime import UTC, datetime

import pytest

from rollbook.cli import main
from rollbook.jobs import discover_jobs
from rollbook.students.schemas import CHANGES_SCHEMA
from tests.support import (
    assert_rows,
    change,
    to_sorted_rows,
    student,
    write_data_folder,
    write_parquet_table,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def source(tmp_path):
    return write_data_folder(
        tmp_path / "source",
        raw_students=[student(1), student(2)],
        legacy_students=[student(3, job_id="9")],
    )


def test_exit_code_reflects_validation_result(source, target, capsys):
    store_args = ["--source", source, "--target", target.location]
    invalid_data_args = ["--students", "legacy_students"]
    assert main(["load", *store_args, *invalid_data_args]) == 1
    assert target.table_names() == []
    assert main(["check", "--source", source, *invalid_data_args]) == 1
    assert "foreign_key on students.job_id (1)" in capsys.readouterr().out

    assert main(["load", *store_args, "--loaded-at", "2024-05-01T06:00"]) == 0
    timestamps_df = (
        target.read("student_information").select("loaded_on_date").distinct()
    )
    assert_rows(timestamps_df, [(datetime(2024, 5, 1, 6, tzinfo=UTC),)])
    assert main(["verify", *store_args]) == 0
    assert main(["verify", *store_args, *invalid_data_args]) == 1


def test_blocked_load_reports_violating_ids(source, target, tmp_path, capsys):
    invalid_data_args = ["--source", source, "--students", "legacy_students"]
    store_args = ["--target", str(tmp_path / "published"), "--reports", target.location]
    assert main(["load", *invalid_data_args, *store_args]) == 1
    assert (
        "|foreign_key|students|job_id|error|3|9|9|1|"
        in capsys.readouterr().out.replace(" ", "")
    )
    assert_rows(target.read("offences").select("row_id", "orphan_id"), [(3, 9)])
    assert_rows(target.read("load_log").select("status"), [("blocked",)])
    assert main(["diagnose", *invalid_data_args]) == 0
    assert "|job_id|9|1|3|" in capsys.readouterr().out.replace(" ", "")


def test_run_handles_loaded_at_and_reports_quality_gate_failure(source, target):
    assert main(["run", "quality_gate", source]) == 1

    def run_and_get_timestamp(*options):
        assert (
            main(
                [
                    "run",
                    "student_etl_run",
                    source,
                    "--target",
                    target.location,
                    *options,
                ]
            )
            == 0
        )
        return to_sorted_rows(
            target.read("student_information").select("loaded_on_date")
        )[0][0]

    assert run_and_get_timestamp("--loaded-at", "2024-05-01") == datetime(
        2024, 5, 1, tzinfo=UTC
    )
    assert (
        datetime.now(UTC).replace(microsecond=0)
        <= run_and_get_timestamp()
        <= datetime.now(UTC)
    )
    with pytest.raises(SystemExit, match="takes no --loaded-at"):
        main(["run", "preview_rows", source, "--loaded-at", "2024-05-01"])


def test_run_writes_job_tables_and_result(source, target):
    store_args = ["--target", target.location, "--output", target.location]
    assert main(["run", "merge_duplicate_accounts", source, *store_args]) == 0
    assert_rows(target.read("account_clusters"), [(1, 1), (2, 1)])
    assert_rows(target.read("merge_duplicate_accounts").select("account_count"), [(2,)])
    with pytest.raises(SystemExit, match="takes no --target"):
        main(["run", "preview_rows", source, *store_args])


def test_list_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )


def test_ingested_enrolments_can_be_loaded(source, tmp_path, target):
    (tmp_path / "csv").mkdir()
    contact_info = '"{""email"": ""a@mail.test"", ""mailing_address"": ""a,b,c,1""}"'
    (tmp_path / "csv" / "new.csv").write_text(
        f"8,Ann,1990,F,{contact_info},1,2,3,4\ncut off\n"
    )
    assert main(["ingest", str(tmp_path / "csv"), "--target", source]) == 0
    store_args = ["--source", source, "--target", target.location]
    assert main(["load", *store_args, "--students", "enrolments"]) == 0
    assert_rows(target.read("student_studies"), [(8, 2, 4.0)])


def test_follow_orphan_keys_requires_lookups_and_writes_alerts(spark, source, tmp_path):
    write_parquet_table(
        tmp_path / "inbox" / "0.parquet", [change(1, 0, job_id="9")], CHANGES_SCHEMA
    )
    folder_args = [
        "--inbox",
        str(tmp_path / "inbox"),
        "--folder",
        str(tmp_path / "job"),
    ]
    with pytest.raises(SystemExit, match="needs --lookups"):
        main(["follow", "orphan-keys", *folder_args])
    assert main(["follow", "orphan-keys", *folder_args, "--lookups", source]) == 0
    assert_rows(
        spark.read.parquet(str(tmp_path / "job" / "alerts")).select("orphan_id"), [(9,)]
    )
