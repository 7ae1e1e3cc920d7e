import pytest
from pyspark.sql import functions as F

from rollbook.llm.stored_order import arrange_by_position, stored_position
from rollbook.runtime import materialize
from tests.support import assert_rows


@pytest.mark.parametrize("count", [0, 3, 500])
def test_materialization_preserves_row_order(spark, configure, count):
    configure("spark.sql.files.maxRecordsPerFile", 20)
    shuffled_df = (
        spark.range(count).withColumn("_metadata", F.lit("extra")).repartition(5)
    )
    stored_df = materialize(arrange_by_position(shuffled_df, "id"))
    sorted_rows = sorted(stored_df.select(stored_position(stored_df), "id").collect())
    assert [row.id for row in sorted_rows] == list(range(count))


def test_partitions_are_balanced(spark):
    sizes_df = (
        arrange_by_position(spark.range(800), "id")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert_rows(sizes_df, [(partition, 100) for partition in range(8)])


def test_stored_position_is_null_for_unmaterialized_dataframes(spark, tmp_path):
    spark.range(1).write.json(str(tmp_path / "json"))
    derived_df = materialize(spark.range(1)).groupBy("id").count()
    for df in (spark.range(1), spark.read.json(str(tmp_path / "json")), derived_df):
        assert_rows(df.select(stored_position(df).alias("place")), [(None,)])
