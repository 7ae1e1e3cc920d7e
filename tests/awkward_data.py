"""Generate a small edge-case dataset that is far dirtier and more skewed than real data.

All data is synthetic, including the deliberately corrupted values. A third of the rows share
one uuid, many are duplicates, and ids, names and timestamps collide frequently.
"""

import csv
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.students.schemas import RAW_STUDENTS_SCHEMA
from tests.support import change, make_contact_json, student, write_data_folder

# The first value of each column is sampled most often.
EDGE_CASE_VALUES = {
    "name": [
        "Ann Lee",
        "ann lee ",
        "Anne Lee",
        "Änn Lée",
        "Bo",
        "B",
        "",
        "Nan",
        "😀 Li",
        None,
    ],
    "dob": [
        "1990-05-17",
        "1990-5-17",
        "1990",
        "1975-02",
        " 1961-12-01 ",
        "1990-02-30",
        "",
        None,
    ],
    "sex": ["F", "M", "f", "", None],
    "contact_info": [
        make_contact_json(),
        make_contact_json("1 ELM ST,AVON,Ohio,01234", " ANN@mail.test"),
        make_contact_json("2 Oak Rd, Éby, Ohio, 01234", "bo@mail.test"),
        make_contact_json(
            "3 Oak Rd, Flat 2, Avon, Iowa, 54321-0001, USA", "li@mail.test"
        ),
        make_contact_json("no commas", ""),
        make_contact_json(",,,", "x@mail.test"),
        make_contact_json(None),
        '{"Email": "a@mail.test", "mailing_address": "4 Ash Way, Avon, Iowa, 54321"}',
        '{"email": "cut@mail.test", "mailing_addr',
        None,
    ],
    "job_id": ["1.0", "2", "+2.9", " 3. ", "99.0", "3000000000", "n/a", None],
    "num_course_taken": ["6.0", "0", "-1.0", "2147483647", "NaN", None],
    "current_career_path_id": ["2.0", "1", "3.0", "-1.0", "", None],
    "time_spent_hrs": [
        "12.5",
        "40",
        "-0.0",
        "0",
        "-2.5",
        "1e6",
        "NaN",
        "Infinity",
        "4 hrs",
        None,
    ],
}
COURSE_ROWS = [
    (1, "maps", 20),
    (2, "charts", 40),
    (2, "Charts", None),
    (3, None, 80),
    (None, "x", 1),
]
JOB_ROWS = [
    (1, "lab", 5),
    (1, "lab", 5),
    (2, None, 1),
    (2, "shop", None),
    (2**32 + 3, "far", 9),
]


def _fields(rng: random.Random) -> dict:
    fields = {
        column: values[0] if rng.random() < 0.45 else rng.choice(values)
        for column, values in EDGE_CASE_VALUES.items()
    }
    random_uuid = rng.choice([None, -5, 2**62, 2**62 + 1, *range(90)])
    return {"uuid": 7 if rng.random() < 1 / 3 else random_uuid} | fields


def _generate_students(rng: random.Random, size: int) -> list[tuple]:
    rows = [student(**_fields(rng)) for _ in range(size)]
    return rows + rng.choices(rows, k=size // 8) + [student(7)] * (size // 8)


def generate_edge_case_changes(rng: random.Random, size: int) -> list[tuple]:
    """Generate unordered CDC events with timestamp ties, deletes, late arrivals and duplicates."""
    rows = [
        change(
            change_id,
            hour=rng.randrange(0, 200, 4) + rng.choice([0, 0, 0.3]),
            kind=rng.choice(["insert", "update", "update", "update", "delete"]),
            delay=rng.choice([0, 1, 1.001, -2, 150]),
            **_fields(rng),
        )
        for change_id in rng.sample(range(10**6), size)
    ]
    rows += rng.choices(rows, k=size // 5)
    rng.shuffle(rows)
    return rows


def _generate_export_lines(rng: random.Random, size: int) -> dict[str, list]:
    lines = []
    for row in _generate_students(rng, size):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(row)
        line = buffer.getvalue()
        malformed_lines = [
            line[:40],
            line + ",x",
            "S-" + line,
            "  ",
            "",
            ",".join(RAW_STUDENTS_SCHEMA.names),
        ]
        lines.append(line if rng.random() < 0.7 else rng.choice(malformed_lines))
    line_numbers = list(range(1, len(lines) + 1))
    file_names = rng.choices(["a b+c.csv", "001", "_é%20.csv"], k=len(lines))
    return {
        "line_id": line_numbers,
        "file_name": file_names,
        "line_no": line_numbers,
        "line_text": lines,
    }


def write_edge_case_dataset(data_dir: Path, size: int = 240) -> str:
    """Write the dataset to `data_dir` and return its path. With a size of 0, all tables are empty."""
    rng = random.Random(size)
    students = _generate_students(rng, size)
    lookups = (
        {"courses": COURSE_ROWS, "jobs": JOB_ROWS}
        if size
        else {"courses": [], "jobs": []}
    )
    write_data_folder(
        data_dir,
        raw_students=students,
        prior_students=students[::2] + _generate_students(rng, size // 3),
        legacy_students=_generate_students(rng, size),
        student_changes=generate_edge_case_changes(rng, size),
        raw_courses=lookups["courses"],
        raw_jobs=lookups["jobs"],
        legacy_courses=lookups["courses"][:-1],
        legacy_jobs=[*lookups["jobs"], (None, "none", 0)][: 6 if size else 0],
    )

    def sample_column(dtype: pa.DataType, *values: object) -> pa.Array:
        return pa.array(rng.choices(values, k=size), dtype)

    def sample_keys() -> pa.Array:
        return sample_column(pa.int64(), None, *range(size))

    def sample_amounts() -> pa.Array:
        return sample_column(pa.float64(), 1.5, -1.0, -0.0, float("nan"), None)

    line_types = [pa.int64(), pa.string(), pa.int64(), pa.string()]
    lines = _generate_export_lines(rng, size)
    extra_tables = {
        "export_lines": {
            n: pa.array(lines[n], t) for n, t in zip(lines, line_types, strict=True)
        },
        "customer": {
            "c_custkey": pa.array(range(size), pa.int64()),
            "c_acctbal": sample_amounts(),
        },
        "orders": {
            "o_orderkey": sample_keys(),
            "o_custkey": sample_keys(),
            "o_totalprice": sample_amounts(),
        },
        "lineitem": {
            "l_orderkey": sample_keys(),
            "l_quantity": sample_amounts(),
            "l_extendedprice": sample_amounts(),
        },
    }
    for name, columns in extra_tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)
