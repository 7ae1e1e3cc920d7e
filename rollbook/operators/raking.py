"""Raking, or iterative proportional fitting: weights that make a sample match known margins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.groups import with_group_totals
from rollbook.runtime import checkpoint

# Up to this many cells are raked in a single partition, which avoids a shuffle per step.
MAX_CELLS_IN_ONE_PARTITION = 200_000


def rake(
    cells_df: DataFrame,
    margins: Sequence[str],
    sample_col: str,
    population_col: str,
    num_iterations: int,
    max_cells_in_one_partition: int = MAX_CELLS_IN_ONE_PARTITION,
) -> DataFrame:
    """Return the cells with a positive sample count, each with its raking `weight`.

    `cells_df` has one row per combination of the margins, with its sample and population counts.
    Weights start at 1. Each iteration takes the margins in turn and scales the weights so that the
    weighted sample count of every value of that margin equals its population count.
    """
    cells_df = checkpoint(cells_df)
    fits_one_partition = cells_df.count() <= max_cells_in_one_partition

    def with_margin_total(
        df: DataFrame, margin: str, value: Column, output_col: str
    ) -> DataFrame:
        if fits_one_partition:
            return df.withColumn(
                output_col, F.sum(value).over(Window.partitionBy(margin))
            )
        return with_group_totals(df, [margin], **{output_col: F.sum(value)})

    if fits_one_partition:
        cells_df = cells_df.repartition(1)
    target_cols = {margin: f"_goal_{index}" for index, margin in enumerate(margins)}
    for margin, target_col in target_cols.items():
        cells_df = with_margin_total(
            cells_df, margin, F.col(population_col), target_col
        )

    passthrough_cols = [*margins, sample_col, *target_cols.values()]
    weighted_count = F.col("weight") * F.col(sample_col)
    cells_df = cells_df.filter(F.col(sample_col) > 0).withColumn("weight", F.lit(1.0))
    for _ in range(num_iterations):
        for margin, target_col in target_cols.items():
            cells_df = with_margin_total(cells_df, margin, weighted_count, "_reached")
            cells_df = cells_df.selectExpr(
                *passthrough_cols, f"weight * {target_col} / _reached AS weight"
            )
    return cells_df.select(*margins, sample_col, "weight")
