"""Detect anomalous records that pass validation but look fake, mistyped or inconsistent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.calendar import decade
from rollbook.functions.text import normalize_text
from rollbook.operators.lookups import join_lookup
from rollbook.operators.ordering import with_row_number
from rollbook.operators.surprise import RareValueSignal, SharedValueSignal, score_rows
from rollbook.students import cleaning, extracts
from rollbook.students.rules import with_validation_results
from rollbook.students.schemas import (
    COURSE_COUNT_COLUMN,
    HOURS_COLUMN,
    CAREER_PATH_COLUMN,
)

DISPLAY_COLUMNS = ("uuid", "name", "dob", "email_address")


def _order_of_magnitude(value_sql: str) -> Column:
    """Bucket a value on a log2 scale. Zero, negative values and NaN get separate buckets."""
    return F.expr(f"struct(signum({value_sql}), rint(log2(abs({value_sql}))))")


def _name_format() -> Column:
    """Return a name's word count, whether it is single-case, and whether it has digits or symbols.

    Names in caseless scripts get the same format as properly capitalised names.
    """
    return F.expr(r"""struct(
            least(regexp_count(name, r'[^\s\p{Z}]+'), 5),
            (name RLIKE r'\p{Lu}') != (name RLIKE r'\p{Ll}'),
            name RLIKE r'[\p{N}\p{S}]')""")


def _email_contradicts_name() -> Column:
    """Check whether the email's local part contains none of the words in the name.

    Only ASCII words of three or more letters count, so accents and other scripts aren't flagged.
    """
    local_part = F.lower(F.substring_index("email_address", "@", 1))
    words = F.expr(r"regexp_extract_all(lower(name), r'(?U)\b[a-z]{3,}\b', 0)")
    return (F.size(words) > 0) & ~F.exists(
        words, lambda word: local_part.contains(word)
    )


def _anomaly_signals() -> dict[str, RareValueSignal | SharedValueSignal]:
    """Return the anomaly signals by name. Each signal's baseline is estimated from the data."""
    effort_ratio_sql = f"try_divide({HOURS_COLUMN}, (greatest({COURSE_COUNT_COLUMN}, 0) + 1D) * hours_to_complete)"
    birth_decade = decade("birth_year")
    return {
        "odd_name": RareValueSignal(_name_format()),
        "email_unlike_name": RareValueSignal(_email_contradicts_name()),
        "odd_birth_year": RareValueSignal(birth_decade),
        "odd_sex": RareValueSignal(F.col("sex")),
        "odd_course_count": RareValueSignal(_order_of_magnitude(COURSE_COUNT_COLUMN)),
        "hours_unlike_courses": RareValueSignal(
            _order_of_magnitude(effort_ratio_sql), given=F.signum(COURSE_COUNT_COLUMN)
        ),
        "path_unlike_age": RareValueSignal(
            _order_of_magnitude("hours_to_complete"), given=birth_decade
        ),
        "place_unlike_zipcode": RareValueSignal(
            F.struct(normalize_text("city"), normalize_text("state")),
            given=F.col("zipcode"),
        ),
        "shared_email": SharedValueSignal(normalize_text("email_address")),
        "shared_address": SharedValueSignal(
            F.struct(normalize_text("street"), "zipcode")
        ),
        "shared_name_and_birth_date": SharedValueSignal(
            F.struct(normalize_text("name"), "dob")
        ),
    }


def rank_suspects(
    students_df: DataFrame, courses_df: DataFrame, jobs_df: DataFrame
) -> DataFrame:
    """Deduplicate cleaned rows and rank those that pass validation by descending anomaly score."""
    valid_df = with_validation_results(
        students_df.distinct(), courses_df, jobs_df
    ).filter("accepted")
    enriched_df = join_lookup(
        valid_df, CAREER_PATH_COLUMN, courses_df, "career_path_id"
    )
    scored_df = score_rows(enriched_df, DISPLAY_COLUMNS, _anomaly_signals())
    return with_row_number(
        scored_df, [F.desc("score"), *DISPLAY_COLUMNS, "reasons"], "rank"
    )


def score_suspect_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank records that pass validation by how fake, mistyped or inconsistent they appear."""
    raw_df, courses_df, jobs_df = extracts.current(spark, data_dir).tables()
    return rank_suspects(cleaning.clean(raw_df), courses_df, jobs_df)
