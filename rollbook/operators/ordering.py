"""Order-dependent operations that avoid processing a whole table or hot key in a single task."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.operators.skew import is_in
from rollbook.runtime import checkpoint, get_shuffle_partitions, create_small_df

# `monotonically_increasing_id` stores the row number in these low bits and the partition id above.
ROW_NUMBER_BITS = 33

SLICE = "_slice"
UNSLICED = -1


def top_n_rows(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first `n` rows in the given order, with a 1-based `position` as first column."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Sort the rows and prepend a consecutive, 1-based row number column.

    Range partitions are sorted in parallel, and each offsets its row numbers by the sizes of the
    preceding ones. A checkpointed row id breaks ties, so even equal rows can span partitions.
    """
    indexed_df = checkpoint(df.withColumn("_id", F.monotonically_increasing_id()))
    sorted_df = checkpoint(
        indexed_df.orderBy(*order_by, "_id").withColumn(
            "_id", F.monotonically_increasing_id()
        )
    ).withColumn("_range", F.shiftright("_id", ROW_NUMBER_BITS))

    # One row per shuffle partition, so it is safe to collect and to broadcast.
    partition_sizes = sorted(sorted_df.groupBy("_range").count().collect())
    starts = accumulate((size for _, size in partition_sizes), initial=1)
    offsets = [
        (partition_id, start - (partition_id << ROW_NUMBER_BITS))
        for (partition_id, _), start in zip(partition_sizes, starts, strict=False)
    ]
    offsets_df = create_small_df(
        df.sparkSession, offsets, "_range bigint, _shift bigint"
    )
    position = (F.col("_id") + F.col("_shift")).alias(output_col)
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        position, *df.columns
    )


@dataclass(frozen=True, eq=False)
class NearestNonNull:
    """The nearest non-null value in a key's preceding rows, or its following rows if `ahead`."""

    value: Column
    ahead: bool = False

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(window)

    def of_slice(self, sort_key: Column) -> Column:
        agg_fn = F.min_by if self.ahead else F.max_by
        return agg_fn(self.value, F.when(self.value.isNotNull(), sort_key))

    def combine(self, within_slice: Column, carry: Column) -> Column:
        return F.coalesce(within_slice, carry)


@dataclass(frozen=True, eq=False)
class RunningTotal:
    """The sum of a value over a key's preceding rows, or following rows if `ahead`; 0 if none."""

    value: Column
    ahead: bool = False

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.zeroifnull(F.sum(value).over(window))

    def of_slice(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def combine(self, within_slice: Column, carry: Column) -> Column:
        return within_slice + F.zeroifnull(carry)


@dataclass(frozen=True)
class SkewSafeWindow:
    """Window aggregates over each key's preceding or following rows, safe for hot keys.

    `cut` range-partitions the rows of hot keys into slices that are contiguous in sort order.
    `scan` evaluates windows within each slice and propagates one summary row per slice across
    slice boundaries. Other keys need no propagation, and without hot keys this is a plain window.

    `order` lists ascending sort columns, which must be non-null and together unique within a key.
    """

    key: str
    order: Sequence[str]
    hot: Collection = ()

    def cut(self, df: DataFrame) -> DataFrame:
        """Add the slice column required by `scan`. It is safe to filter the rows afterwards."""
        if not self.hot:
            return df.withColumn(SLICE, F.lit(UNSLICED))
        is_hot = is_in(self.key, self.hot)
        partitioned_df = df.filter(is_hot).repartitionByRange(
            get_shuffle_partitions(df.sparkSession), self.key, *self.order
        )
        # Range boundaries are sampled, so checkpoint before anything depends on them.
        sliced_df = checkpoint(partitioned_df.withColumn(SLICE, F.spark_partition_id()))
        return (
            df.filter(~is_hot).withColumn(SLICE, F.lit(UNSLICED)).unionByName(sliced_df)
        )

    def scan(
        self, df: DataFrame, **aggregates: NearestNonNull | RunningTotal
    ) -> DataFrame:
        """Add one column per aggregate. The window frame excludes the current row."""
        windowed_df = df.withColumns(
            {
                name: agg.over(
                    agg.value,
                    _build_window_spec([self.key, SLICE], self.order, agg.ahead),
                )
                for name, agg in aggregates.items()
            }
        )
        if not self.hot:
            return windowed_df

        summaries_df = (
            df.filter(F.col(SLICE) != UNSLICED)
            .groupBy(self.key, SLICE)
            .agg(
                *(
                    agg.of_slice(F.struct(*self.order)).alias(n)
                    for n, agg in aggregates.items()
                )
            )
        )
        carry_exprs = (
            agg.over(
                F.col(name), _build_window_spec([self.key], [SLICE], agg.ahead)
            ).alias(name)
            for name, agg in aggregates.items()
        )
        # At most one row per hot key plus one per slice boundary, so it is safe to broadcast.
        carry_df = summaries_df.select(
            self.key, SLICE, F.struct(*carry_exprs).alias("_carry")
        )
        combined_exprs = {
            name: agg.combine(F.col(name), F.col("_carry")[name])
            for name, agg in aggregates.items()
        }
        joined_df = windowed_df.join(F.broadcast(carry_df), [self.key, SLICE], "left")
        return joined_df.withColumns(combined_exprs).drop("_carry")


def _build_window_spec(
    partition_by: Sequence[str], order_by: Sequence[str], ahead: bool
) -> WindowSpec:
    """Build a window over all preceding rows, or all following rows if `ahead`.

    `ahead` reverses the sort order because unbounded following frames take quadratic time in Spark.
    """
    direction = F.desc if ahead else F.asc
    window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)
