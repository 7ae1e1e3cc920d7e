"""Clean, check, publish and study student records.

A STORE is a folder of Parquet tables, a JDBC URL, or catalog:DATABASE.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from rollbook.jobs import discover_jobs
from rollbook.plans.audit import audit_target, create_target_tables, verify_students
from rollbook.plans.cleaning import ingest_lines
from rollbook.plans.enrolment_files import load_folder
from rollbook.plans.etl import loading, summarize_target
from rollbook.plans.explore import explore
from rollbook.plans.gate import cast_failures_of, orphan_keys_of
from rollbook.plans.incremental import append_students
from rollbook.plans.load_log import record_load
from rollbook.runtime import checkpoint, materialize
from rollbook.sources.csv_files import read_lines
from rollbook.sources.jdbc import JdbcStore
from rollbook.sources.store import CatalogStore, ParquetStore, Store
from rollbook.streaming.cleaning import CleanFeed, DistinctChanges
from rollbook.streaming.current_state import LatestStudents, StudentsPerPath
from rollbook.streaming.feed import read_feed
from rollbook.streaming.history import StudentHistory
from rollbook.streaming.monitoring import (
    DailyGate,
    LookupJob,
    MissingByHour,
    OrphanAlerts,
)
from rollbook.streaming.repairs import QuarantineRepairs
from rollbook.students import cleaning
from rollbook.students.extracts import Extract
from rollbook.students.offences import offences
from rollbook.students.publishing import CleanExtract

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 60

FEED_JOBS = {
    "clean": CleanFeed,
    "dedup": DistinctChanges,
    "upsert": LatestStudents,
    "students-per-path": StudentsPerPath,
    "missing-by-hour": MissingByHour,
    "daily-gate": DailyGate,
    "orphan-keys": OrphanAlerts,
    "repairs": QuarantineRepairs,
    "history": StudentHistory,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data failed a check."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    return args.command(args) or 0


def _open_store(args: argparse.Namespace, option: str) -> Store:
    address = getattr(args, option)
    if address.startswith("jdbc:"):
        return JdbcStore(_get_spark_session(), address, args.connections)
    if address.startswith("catalog:"):
        return CatalogStore(_get_spark_session(), address.removeprefix("catalog:"))
    return ParquetStore(_get_spark_session(), address)


def _get_spark_session() -> SparkSession:
    """All settings are left to spark-submit and the cluster's defaults."""
    return SparkSession.builder.getOrCreate()


def _build_extract(args: argparse.Namespace) -> Extract:
    return Extract(_open_store(args, "source"), args.students, args.courses, args.jobs)


def _load(args: argparse.Namespace) -> int:
    """Clean and check an extract, and replace the target's seven tables if it passes.

    If it is blocked, show the rows and values behind each failed check.
    """
    log.info(
        "To resume this load after a failure, pass --loaded-at %s",
        args.loaded_at.isoformat(),
    )
    extract = _build_extract(args)
    target = _open_store(args, "target")
    earlier = (
        replace(extract, students_table=args.fill_from) if args.fill_from else None
    )
    with loading(extract, target, args.loaded_at, earlier) as (cleaned, report):
        report.log()
        found = offences(cleaned, report)
        if args.reports:
            reports = _open_store(args, "reports")
            found = reports.save("offences", found)
            record_load(
                cleaned, report, target, reports, args.started_at, args.loaded_at
            )
        (summarize_target(target) if report.passed else found).show(
            MAX_DISPLAY_ROWS, truncate=False
        )
    return 0 if report.passed else 1


def _append(args: argparse.Namespace) -> None:
    """Add an extract's students that the target doesn't hold yet, without a gate."""
    append_students(
        _build_extract(args).students(), _open_store(args, "target"), args.loaded_at
    )


def _enrol(args: argparse.Namespace) -> None:
    """Add the sound rows of the new CSV files in a folder to the target, and show the ledger."""
    ledger = load_folder(
        args.folder, _build_extract(args), _open_store(args, "target"), args.loaded_at
    )
    ledger.show(MAX_DISPLAY_ROWS, truncate=False)


def _diagnose(args: argparse.Namespace) -> None:
    """Show an extract's ids that no lookup has, and its values that don't convert."""
    for faults in (orphan_keys_of, cast_failures_of):
        faults(_build_extract(args)).show(MAX_DISPLAY_ROWS, truncate=False)


def _check(args: argparse.Namespace) -> int:
    """Run the quality gate on an extract, and write nothing."""
    report = CleanExtract.of(_build_extract(args)).check()
    print(report)
    return 0 if report.passed else 1


def _explore(args: argparse.Namespace) -> None:
    """Profile an extract and load it without a gate, under the analysts' column names."""
    exploration = explore(
        _build_extract(args), _open_store(args, "target"), args.loaded_at
    )
    for name, report in vars(exploration).items():
        print(name)
        report.show(MAX_DISPLAY_ROWS, truncate=False)


def _verify(args: argparse.Namespace) -> int:
    """Compare the target's student tables with what the extract should give."""
    students = materialize(cleaning.clean(_build_extract(args).students()))
    differences = checkpoint(
        verify_students(students, {"target": _open_store(args, "target")})
    )
    differences.show(truncate=False)
    return 0 if differences.filter("NOT matches").isEmpty() else 1


def _declare(args: argparse.Namespace) -> None:
    """Create those of the seven tables that the target lacks."""
    create_target_tables(_open_store(args, "target")).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _audit(args: argparse.Namespace) -> None:
    """List the target's present, missing and unexpected tables."""
    audit_target(_open_store(args, "target")).show(MAX_DISPLAY_ROWS, truncate=False)


def _ingest(args: argparse.Namespace) -> None:
    """Read a folder of CSV extracts into the tables enrolments and malformed_lines."""
    stored = ingest_lines(
        read_lines(_get_spark_session(), args.folder), _open_store(args, "target")
    )
    stored.selectExpr("count(*) AS lines", "count(bad_line) AS malformed").show()


def _follow(args: argparse.Namespace) -> None:
    """Run a streaming job on the changes that are delivered to a folder."""
    spark = _get_spark_session()
    kind = FEED_JOBS[args.job]
    if not issubclass(kind, LookupJob):
        job = kind(spark, args.folder)
    elif args.lookups:
        job = kind(spark, Extract(_open_store(args, "lookups")), args.folder)
    else:
        raise SystemExit(f"{args.job} needs --lookups")
    changes = read_feed(spark, args.inbox)
    if args.every:
        job.start(changes, processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(changes)
        job.result().show(MAX_DISPLAY_ROWS)


def _list(args: argparse.Namespace) -> None:
    """Show the jobs that `run` knows."""
    for name, job in discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> int:
    """Run a named job on a data folder, and show or store its result."""
    job = discover_jobs()[args.job]
    accepted = inspect.signature(job).parameters.keys()
    options = {
        name: _open_store(args, name)
        for name in ("target", "reports")
        if getattr(args, name)
    }
    plain = {"folder": args.folder, "loaded_at": args.loaded_at}
    options |= {name: value for name, value in plain.items() if value}
    if refused := options.keys() - accepted:
        raise SystemExit(f"{args.job} takes no --{min(refused).replace('_', '-')}")

    verdicts = []
    defaults = {"loaded_at": args.started_at, "on_verdict": verdicts.append}
    options = {name: defaults[name] for name in defaults.keys() & accepted} | options
    result = job(_get_spark_session(), args.data_dir, **options)
    if args.output:
        _open_store(args, "output").overwrite(args.job, result)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    for report in verdicts:
        report.log()
    return 0 if all(report.passed for report in verdicts) else 1


def _parser() -> argparse.ArgumentParser:
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("--source", required=True, metavar="STORE")
    source.add_argument("--students", default=Extract.students_table, metavar="TABLE")
    source.add_argument("--courses", default=Extract.courses_table, metavar="TABLE")
    source.add_argument("--jobs", default=Extract.jobs_table, metavar="TABLE")

    target = argparse.ArgumentParser(add_help=False)
    target.add_argument("--target", required=True, metavar="STORE")

    def timed(default: datetime | None) -> argparse.ArgumentParser:
        parent = argparse.ArgumentParser(add_help=False)
        parent.add_argument(
            "--loaded-at",
            type=datetime.fromisoformat,
            default=default,
            metavar="TIME",
            help="ISO 8601, in UTC unless it has an offset (default: now)",
        )
        return parent

    now = datetime.now(UTC).replace(microsecond=0)
    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__)
    parser.add_argument(
        "--connections", type=int, default=8, help="per database (default: 8)"
    )
    parser.set_defaults(started_at=now)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(command=action)
        return added

    load = command(_load, source, target, timed(now))
    load.add_argument(
        "--fill-from", metavar="TABLE", help="earlier students, to fill gaps from"
    )
    load.add_argument(
        "--reports", metavar="STORE", help="for the tables load_log and offences"
    )
    command(_append, source, target, timed(now))
    command(_enrol, source, target, timed(now)).add_argument("folder")
    command(_check, source)
    command(_diagnose, source)
    command(_explore, source, target, timed(now))
    command(_verify, source, target)
    command(_declare, target)
    command(_audit, target)
    command(_ingest, target).add_argument("folder")

    follow = command(_follow)
    follow.add_argument("job", choices=FEED_JOBS)
    follow.add_argument(
        "--inbox", required=True, help="where changes arrive as Parquet files"
    )
    follow.add_argument(
        "--folder", required=True, help="where the job keeps tables and progress"
    )
    follow.add_argument(
        "--lookups", metavar="STORE", help="holds raw_courses and raw_jobs"
    )
    follow.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )

    command(_list)
    run = command(_run, timed(None))
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--target", metavar="STORE", help="for the tables that the job writes"
    )
    run.add_argument("--reports", metavar="STORE", help="for the job's side reports")
    run.add_argument(
        "--folder", help="where a merging or streaming job keeps its state"
    )
    run.add_argument(
        "--output", metavar="STORE", help="for the result, under the job's name"
    )
    return parser
