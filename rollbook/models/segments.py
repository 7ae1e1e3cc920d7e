"""Segment students by age and study effort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.missing import finite_or_null
from rollbook.models.evaluation import Learned
from rollbook.operators.clustering import k_means
from rollbook.runtime import checkpoint
from rollbook.sources.store import Store
from rollbook.students import cleaning, extracts
from rollbook.students.schemas import COURSE_COUNT_COLUMN, HOURS_COLUMN

NUM_SEGMENTS = 4


def train_segment_model(
    students_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> Learned:
    """Run k-means on cleaned students with a birth year, a course count and finite hours >= 0."""
    selected_df = students_df.select(
        "uuid", "birth_year", COURSE_COUNT_COLUMN, HOURS_COLUMN
    )
    valid_df = (
        checkpoint(selected_df).filter(finite_or_null(HOURS_COLUMN) >= 0).dropna()
    )
    features = {
        "birth_year": F.col("birth_year"),
        COURSE_COUNT_COLUMN: F.col(COURSE_COUNT_COLUMN),
        "log_hours": F.log1p(HOURS_COLUMN),
    }
    clustering = k_means(valid_df, features, num_segments)
    return Learned(clustering.rows, {"student_segments": clustering.segments})


def student_segments(
    spark: SparkSession, data_dir: str, report_store: Store | None = None
) -> DataFrame:
    """Cluster cleaned student records into four segments by age and study effort."""
    students_df = cleaning.clean(extracts.current(spark, data_dir).students())
    return train_segment_model(students_df).reported(report_store)
