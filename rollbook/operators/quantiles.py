"""Exact order statistics per group, avoiding `percentile`, which buffers a group in one task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.groups import join_null_safe

BANDS_PER_OCTAVE = 512

# Every positive double is greater than 2 ** -SMALLEST_EXPONENT.
SMALLEST_EXPONENT = 1100


def values_at_ranks(
    counts_df: DataFrame,
    group_col: str,
    value_col: str,
    count_col: str,
    **ranks: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per group, with a column per entry of `ranks` holding the value at that rank.

    `counts_df` has one row per group and distinct finite value, with its occurrence count; it is
    read twice. Each entry of `ranks` maps the group size to a 1-based rank in ascending order.

    Values are binned into narrow logarithmic bands. The band sizes determine which band contains a
    rank, and only that band is sorted. For 32-bit numbers this bounds both the bands per group and
    the values per band, regardless of the row count.
    """
    value = F.col(value_col).cast("double")
    magnitude = F.floor((F.log2(F.abs(value)) + SMALLEST_EXPONENT) * BANDS_PER_OCTAVE)
    banded_df = counts_df.withColumn(
        "_band", F.zeroifnull(magnitude * F.signum(value).cast("int"))
    )

    group_window = Window.partitionBy(group_col)
    group_size = F.sum("_band_rows").over(group_window)
    band_offset = F.sum("_band_rows").over(group_window.orderBy("_band")) - F.col(
        "_band_rows"
    )
    ranks_in_band = F.array(
        *(rank_fn(group_size) - band_offset for rank_fn in ranks.values())
    )
    target_bands_df = (
        banded_df.groupBy(group_col, "_band")
        .agg(F.sum(count_col).alias("_band_rows"))
        .withColumn("_places", ranks_in_band)
        .filter("exists(_places, place -> place BETWEEN 1 AND _band_rows)")
    )

    cumulative_count = F.sum(count_col).over(
        Window.partitionBy(group_col, "_band").orderBy(value_col)
    )
    candidates_df = join_null_safe(
        banded_df, target_bands_df, [group_col, "_band"]
    ).withColumn("_last", cumulative_count)

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = rank.between(
            F.col("_last") - F.col(count_col) + 1, F.col("_last")
        )
        return F.min(F.when(contains_rank, F.col(value_col)))

    return candidates_df.groupBy(group_col).agg(
        *(
            get_value_at_rank(F.col("_places")[index]).alias(name)
            for index, name in enumerate(ranks)
        )
    )


def medians(
    counts_df: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Return each group's exact `median` and `size`. See `values_at_ranks` for the input format."""
    medians_df = values_at_ranks(
        counts_df,
        group_col,
        value_col,
        count_col,
        _lower=lambda size: F.shiftright(size + 1, 1),
        _upper=lambda size: F.shiftright(size, 1) + 1,
    ).select(group_col, F.expr("(double(_lower) + double(_upper)) / 2 AS median"))
    return join_null_safe(
        medians_df,
        counts_df.groupBy(group_col).agg(F.sum(count_col).alias("size")),
        [group_col],
    )
