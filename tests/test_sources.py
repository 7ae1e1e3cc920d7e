import csv
import io
from datetime import date
from math import inf
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.runtime import map_concurrently, shared_folder, create_small_df
from rollbook.sources import versioned
from rollbook.sources.csv_files import parse_lines, read_lines, restore_files
from rollbook.sources.versioned import UpsertTable, VersionedTable
from tests.support import assert_rows

CSV_SCHEMA = "id bigint, a string, b string"


def parse(spark, lines):
    lines_df = create_small_df(
        spark, [("f", line) for line in lines], "file_name string, line string"
    )
    return parse_lines(lines_df, StructType.fromDDL(CSV_SCHEMA)).drop("file_name")


csv_field_strategy = st.text(alphabet="a\", \\\t#é'\0", max_size=5)


@given(
    st.lists(
        st.tuples(
            st.integers(-(2**63), 2**63 - 1), csv_field_strategy, csv_field_strategy
        ),
        min_size=150,
    )
)
def test_csv_writer_output_round_trips(spark, rows):
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(rows)
    expected = [(row_id, a or None, b or None, None) for row_id, a, b in rows]
    assert_rows(parse(spark, buffer.getvalue().split("\n")), expected * 2)


def test_malformed_lines_are_preserved_without_affecting_valid_rows(spark):
    # Synthetic lines, deliberately malformed.
    malformed = [
        '1,"open,b',
        "1,a",
        "1,a,b,",
        "x,a,b",
        "1.0,a,b",
        " 1,a,b",
        f"{2**63},a,b",
    ]
    skipped = ["", "   ", "id,a,b"]
    long_field = '"' + 'a"",' * 30_000 + '"'
    valid_rows = [(None, None, None, None), (2, 'a",' * 30_000, "b", None)]
    assert_rows(
        parse(spark, [*malformed, *skipped, ",,", f"+2,{long_field},b"]),
        [(None, None, None, line) for line in malformed] + valid_rows,
    )


def test_restore_writes_one_file_per_name_regardless_of_part_count(spark, tmp_path):
    rows = [("long.csv", n, f"line {n}") for n in (5, 3, 1, 2, 4)] + [
        ("a b.csv", 1, "only")
    ]
    archive_df = create_small_df(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )
    lines_df = restore_files(archive_df, str(tmp_path / "out"), lines_per_part=3)
    assert_rows(lines_df, [(name, text) for name, _, text in rows])
    file_contents = [path.read_text() for path in sorted(tmp_path.rglob("part-*"))]
    assert file_contents == ["only\n", "line 1\nline 2\nline 3\nline 4\nline 5\n"]


def test_read_lines_preserves_special_characters_in_file_names(spark, tmp_path):
    (tmp_path / "a b+c%.csv").write_bytes(b"one\r\ntwo")
    assert_rows(
        read_lines(spark, str(tmp_path)), [("a b+c%.csv", "one"), ("a b+c%.csv", "two")]
    )


def test_versioned_table_replace_is_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.replace(0, spark.range(2))
    with pytest.raises(Exception, match="half-way"):
        table.replace(
            1,
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "half-way").isNull()),
        )
    assert table.next_version() == 1
    table.replace(1, table.read().selectExpr("id + 10 AS id"))
    assert_rows(table.read(), [(10,), (11,)])
    assert_rows(table.read(before=1), [(0,), (1,)])


def test_merge_keeps_max_row_per_key_and_is_idempotent(spark, tmp_path):
    schema = "key int, age int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], ["age"])
    expected = {}
    for version, batch in enumerate(
        [{1: 5, 2: 5}, {1: 9}, {1: 7, 3: 1}, {2: 6}, {}, {3: 0}]
    ):
        for _ in range(2):
            table.merge(
                version, create_small_df(spark, list(batch.items()), schema).coalesce(1)
            )
        expected |= {
            key: max(age, expected.get(key, age)) for key, age in batch.items()
        }
        assert_rows(table.read(), expected.items())

    assert_rows(table.read(among=create_small_df(spark, [(1,)], "key int")), [(1, 9)])
    superseded = table.superseded()
    active_files = table.read().inputFiles() + table.read(before=5).inputFiles()
    assert superseded and not any(
        f"{folder}/" in file for folder in superseded for file in active_files
    )


def test_single_key_batch_reads_and_compacts_only_its_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PENDING_VERSIONS", 1)
    table = UpsertTable(spark, str(tmp_path), "key bigint, age int", ["key"], ["age"])

    def get_partitions(paths):
        return {Path(path).parent.name for path in paths}

    for age in (0, 1):
        table.merge(age, spark.range(800).selectExpr("id AS key", f"{age} AS age"))
    single_key_df = create_small_df(spark, [(5, 2)], table.schema)
    key_partitions = get_partitions(
        table.read(among=single_key_df.select("key")).inputFiles()
    )
    assert (
        len(key_partitions) == 1 and len(get_partitions(table.read().inputFiles())) == 8
    )

    table.merge(2, single_key_df)
    written_files = [str(path) for path in tmp_path.glob("*2-*/*/part-*")]
    assert (
        get_partitions(written_files) == key_partitions
        and 50 < spark.read.parquet(*written_files).count() < 150
    )
    assert len(table.read(among=single_key_df.select("key")).inputFiles()) == len(
        written_files
    )
    assert_rows(table.read(), [(key, 1 + (key == 5)) for key in range(800)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def mock_cluster_session(**conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        shared_folder(mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///jobs/"}))
        == "hdfs:///jobs"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session())


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark, lambda n: results.append(spark.range(6).count() // n), [0, 2, 3]
        )
    assert sorted(results) == [2, 3]
