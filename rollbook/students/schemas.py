"""Schemas for all tables, from the raw extract to the seven published tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
FLOAT = FloatType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


RAW_STUDENTS_SCHEMA = _build_schema(
    uuid=BIGINT,
    name=TEXT,
    dob=TEXT,
    sex=TEXT,
    contact_info=TEXT,
    job_id=TEXT,
    num_course_taken=TEXT,
    current_career_path_id=TEXT,
    time_spent_hrs=TEXT,
)
COURSES_SCHEMA = _build_schema(
    career_path_id=BIGINT, career_path_name=TEXT, hours_to_complete=BIGINT
)
JOBS_SCHEMA = _build_schema(job_id=BIGINT, job_category=TEXT, avg_salary=BIGINT)

# A CDC event carries the full after-image of the student row; a delete carries only its uuid.
CHANGE_HEADER_SCHEMA = _build_schema(
    change_id=BIGINT, change_type=TEXT, changed_at=TIMESTAMP, logged_at=TIMESTAMP
)
CHANGES_SCHEMA = StructType([*CHANGE_HEADER_SCHEMA, *RAW_STUDENTS_SCHEMA])

CLEAN_STUDENTS_SCHEMA = _build_schema(
    uuid=BIGINT,
    name=TEXT,
    dob=DATE,
    birth_year=INT,
    sex=TEXT,
    email_address=TEXT,
    street=TEXT,
    city=TEXT,
    state=TEXT,
    zipcode=INT,
    job_id=INT,
    num_course_taken=INT,
    current_career_path_id=INT,
    time_spent_hrs=FLOAT,
)
STUDENT_COLUMNS = tuple(CLEAN_STUDENTS_SCHEMA.names)
STUDENT_ATTRIBUTES = STUDENT_COLUMNS[1:]
ADDRESS_PARTS = ("street", "city", "state", "zipcode")

# The same columns before casting: everything except the uuid is still a string.
PARSED_STUDENTS_SCHEMA = _build_schema(
    uuid=BIGINT, **dict.fromkeys(STUDENT_ATTRIBUTES, TEXT)
)
CAST_COLUMNS = tuple(
    name
    for name in STUDENT_COLUMNS
    if CLEAN_STUDENTS_SCHEMA[name] != PARSED_STUDENTS_SCHEMA[name]
)

CAREER_PATH_COLUMN = "current_career_path_id"
HOURS_COLUMN = "time_spent_hrs"
COURSE_COUNT_COLUMN = "num_course_taken"
LOAD_TIME_COLUMN = "loaded_on_date"

# Cleaned student records are published as these four narrow tables.
STUDENT_TABLES = {
    "student_information": ("uuid", "name", "job_id", CAREER_PATH_COLUMN),
    "student_details": ("uuid", "dob", "birth_year", "sex"),
    "student_studies": ("uuid", COURSE_COUNT_COLUMN, HOURS_COLUMN),
    "student_contact": ("uuid", "email_address", *ADDRESS_PARTS),
}
QUARANTINE_TABLE = "missing_data_entries"
TIMESTAMPED_TABLES = ("student_information", QUARANTINE_TABLE)

# Column aliases used by exploratory loads.
ANALYST_COLUMN_ALIASES = {
    "dob": "birthdate",
    COURSE_COUNT_COLUMN: "courses_count",
    CAREER_PATH_COLUMN: "career_path_id",
    HOURS_COLUMN: "hours_spent",
}


def _build_target_schemas() -> dict[str, StructType]:
    fields_by_table = {
        table: [CLEAN_STUDENTS_SCHEMA[name] for name in columns]
        for table, columns in STUDENT_TABLES.items()
    }
    fields_by_table |= {
        "course_info": [*COURSES_SCHEMA],
        "job_info": [*JOBS_SCHEMA],
        QUARANTINE_TABLE: [*PARSED_STUDENTS_SCHEMA],
    }
    for table in TIMESTAMPED_TABLES:
        fields_by_table[table].append(StructField(LOAD_TIME_COLUMN, TIMESTAMP))
    return {table: StructType(fields) for table, fields in fields_by_table.items()}


TARGET_SCHEMAS = _build_target_schemas()
