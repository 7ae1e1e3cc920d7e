"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Block j of a source with weight w is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline. After any
t slots, every source has then contributed more than w*t - 1 and fewer than w*t + 1 blocks. See
Baruah, Cohen, Plaxton and Varvel, "Proportionate progress" (Algorithmica, 1996).

Weights are integer quotas per period, so the schedule repeats. A single period is precomputed as a
lookup table, from which every block's slot is derived. There is no limit on the number of sources
or the period length. No Python runs on the executors.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.columns import (
    column,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from rollbook.operators.ordering import with_row_number
from rollbook.runtime import materialize, get_shuffle_partitions, create_small_df

# Minimum default period in slots, to limit weight rounding error on small corpora.
MIN_PERIOD = 4096

# Number of bits of each slot's block rank that are resolved per pass over the period.
DIGIT_BITS = 3
THRESHOLDS = range(2**DIGIT_BITS - 1)

# Lane shared by sources without their own quota. The remaining lanes are numbered from 0.
OTHER_SOURCES = -1


@dataclass(frozen=True)
class Quotas:
    """Blocks per period by source. Null and sources not in `named` share the `others` quota."""

    named: Mapping[str, int]
    others: int = 0

    def __post_init__(self):
        if min(self.by_lane().values()) < 0:
            raise ValueError("Quotas can't be negative")

    def by_lane(self) -> dict[int, int]:
        return {OTHER_SOURCES: self.others, **dict(enumerate(self.named.values()))}

    def lane(self, source: Column) -> Column:
        names = F.lit(list(self.named)).cast("array<string>")
        return F.zeroifnull(F.array_position(names, source.cast("string"))) - 1


def interleave_sources(
    docs: DataFrame,
    quotas: Quotas | DataFrame,
    block_size: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add the scheduling columns `weight`, `block`, `release`, `deadline`, `slot` and `in_mix`.

    `quotas` is a `Quotas` or a DataFrame with one (`source`, `quota`) row per source. In a
    DataFrame, null is treated as a regular source and missing sources have a quota of 0.

    Each source's documents are ordered by a hash of their id and text, then grouped into blocks of
    `block_size`. The mix consists of the rows where `in_mix` is true, ordered by slot. It ends just
    before the first slot whose source has no full block left, so it has no gaps and preserves the
    weights.

    Each input row produces one output row, regardless of its text. Nulls are hashed like other
    values, and duplicate rows get adjacent positions. Sources with less than one block or a quota
    of 0 are excluded from the weights; their rows have no slot and are not in the mix. Deadline
    ties go to `others` first, then follow the order of `named`; with a DataFrame they are broken by
    source, nulls first. Other columns are passed through unless an output column has the same
    name. Empty input returns an empty result.
    """
    spark = docs.sparkSession
    if isinstance(quotas, Quotas):
        lane = quotas.lane(column(source_column))
        lane_quotas = create_small_df(
            spark, list(quotas.by_lane().items()), "lane bigint, quota bigint"
        )
    else:
        lane = _source_lane_key(column(source_column))
        lane_quotas = quotas.select(
            _source_lane_key(F.col("source")).alias("lane"),
            F.col("quota").cast("bigint"),
        )

    row_hash = F.xxhash64(F.lit(seed), column(id_column), column(text_column))
    # Number rows within hash ranges so that no single task has to process an entire source.
    hashed_docs = docs.select(
        *alias_passthrough_columns(docs), lane.alias("lane"), row_hash.alias("draw")
    ).withColumn(
        "range", F.shiftright("draw", 61 - get_shuffle_partitions(spark).bit_length())
    )
    range_counts = materialize(hashed_docs.groupBy("lane", "range").count())
    block_counts = materialize(
        range_counts.groupBy("lane")
        .agg(_div(F.sum("count"), F.lit(block_size)).alias("block"))
        .join(lane_quotas, "lane")
        .filter("quota > 0 AND block > 0")
    )
    period = block_counts.agg(F.sum("quota")).first()[0] or 0
    schedule = materialize(_build_period_schedule(block_counts.drop("block"), period))
    end_slot = (
        _with_slot(block_counts, schedule, period).agg(F.min("slot")).first()[0] or 0
    )

    preceding_window = (
        Window.partitionBy("lane")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_offsets = materialize(
        range_counts.withColumn(
            "before", F.zeroifnull(F.sum("count").over(preceding_window))
        ).join(block_counts.drop("block"), "lane", "left")
    )
    row_index = (
        F.row_number().over(Window.partitionBy("lane", "range").orderBy("draw")) - 1
    )
    blocks = (
        hashed_docs.withColumn("place", row_index)
        .join(range_offsets, ["lane", "range"])
        .withColumn("block", _div(F.col("before") + F.col("place"), F.lit(block_size)))
    )
    block, quota = F.col("block"), F.col("quota")
    return restore_passthrough_columns(
        _with_slot(blocks, schedule, period),
        weight=F.zeroifnull(F.try_divide(quota, F.lit(period))),
        block=block,
        release=_release_slot(block, quota, period),
        deadline=_deadline_slot(block, quota, period),
        slot="slot",
        in_mix=F.coalesce(F.col("slot") < end_slot, F.lit(False)),
    )


def compute_temperature_quotas(
    docs: DataFrame,
    exponent: float = 0.5,
    min_share: float = 0.5,
    period: int | None = None,
    source_column: str = "source",
) -> DataFrame:
    """Return (source, quota) for each source, proportional to its size raised to `exponent`.

    A small source would run out and end the mix early, so quotas are capped at what each source
    can supply for a mix of about `min_share` of all documents. Null is treated as its own source.

    Quotas are rounded to whole blocks per `period`, with a minimum of 1. The default period is a
    multiple of the document count, so rounding changes a quota by at most half a document.
    """
    source = column(source_column).cast("string").alias("source")
    source_sizes = materialize(docs.groupBy(source).agg(F.count("*").alias("size")))
    # Equal-sized sources share a weight, and n documents give fewer than sqrt(2n) distinct sizes.
    size_histogram = sorted(source_sizes.groupBy("size").count().collect())
    total_docs = sum(size * num_sources for size, num_sources in size_histogram)
    if not total_docs:
        return source_sizes.withColumnRenamed("size", "quota")
    period = period or total_docs * math.ceil(MIN_PERIOD / total_docs)

    # Process sizes in order of exhaustion. Each either sets the sampling rate or is used in full.
    size_histogram.sort(key=lambda row: row["size"] ** (1 - exponent))
    remaining_weights = list(
        accumulate(
            num_sources * size**exponent
            for size, num_sources in reversed(size_histogram)
        )
    )
    docs_needed = min_share * total_docs
    for size, num_sources in size_histogram:
        rate = docs_needed / remaining_weights.pop()
        if rate * size**exponent <= size:
            break
        docs_needed -= size * num_sources
    total_share = sum(
        num_sources * min(size, rate * size**exponent)
        for size, num_sources in size_histogram
    )
    share = F.least(F.col("size"), rate * F.pow("size", F.lit(exponent)))
    quota = F.greatest(F.lit(1), F.round(period * share / total_share).cast("bigint"))
    return source_sizes.select(
        "source", F.when(share > 0, quota).otherwise(0).alias("quota")
    )


def _source_lane_key(source: Column) -> Column:
    """Return a non-null join key with the same sort order as the source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _build_period_schedule(quotas: DataFrame, period: int) -> DataFrame:
    """Return (lane, turn, phase), mapping each turn of a lane to its slot within the period.

    Blocks are ranked by deadline. A block never waits for a later-ranked one, so the set of slots
    used by the blocks up to a given rank depends only on their release times. The block rank for
    each slot can therefore be resolved digit by digit, without a sequential scan of the period.
    """
    spark = quotas.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    slots_per_task = period // num_partitions + 1
    turn, quota = F.col("turn"), F.col("quota")
    blocks = with_row_number(
        quotas.withColumn(
            "start", F.expr(f"explode(sequence(0L, quota - 1, {slots_per_task}L))")
        )
        .repartition(num_partitions, "lane", "start")
        .withColumn("stop", F.least(F.col("start") + slots_per_task, quota))
        .selectExpr("lane", "quota", "explode(sequence(start, stop - 1)) AS turn"),
        [_deadline_slot(turn, quota, period), "lane"],
    ).withColumns(
        {"rank": F.col("position") - 1, "time": _release_slot(turn, quota, period)}
    )

    # Range partition boundaries are sampled, so materialize the tiles before relying on them.
    events = materialize(
        blocks.selectExpr("time", "false AS is_slot", "rank")
        .union(spark.range(period).selectExpr("id", "true", "0L"))
        .repartitionByRange(num_partitions, "time", "is_slot", "rank")
        .withColumn("tile", F.spark_partition_id())
    )
    for unresolved_bits in range((period - 1).bit_length(), 0, -DIGIT_BITS):
        events = _with_next_rank_digit(
            events, unresolved_bits, in_tiles=2**unresolved_bits > slots_per_task
        )
    slots = events.filter("is_slot").selectExpr("rank", "time AS phase")
    return blocks.join(slots, "rank").select("lane", "turn", "phase")


def _with_next_rank_digit(
    events: DataFrame, unresolved_bits: int, in_tiles: bool
) -> DataFrame:
    """Return the release and slot events with one more digit of each slot's `rank` resolved.

    Events are grouped by the rank bits above `unresolved_bits`. For each threshold, a running
    balance increases when a block with a digit at or below the threshold is released, and decreases
    at every slot. A new minimum means none of those blocks is pending, so that slot's digit is
    above the threshold.

    Set `in_tiles` to split groups too large for one task into tiles, or consecutive time ranges.
    """
    shift = max(0, unresolved_bits - DIGIT_BITS)
    digit = F.shiftright("rank", shift) % 2 ** (unresolved_bits - shift)
    partition_keys = ["group", "tile"] if in_tiles else ["group"]
    window = Window.partitionBy(*partition_keys).orderBy("time", "is_slot", "rank")
    running_window, preceding_window = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    deltas = [
        F.when(F.col("is_slot"), -1).otherwise((digit <= n).cast("int"))
        for n in THRESHOLDS
    ]
    balances = events.withColumn(
        "group", F.shiftright("rank", unresolved_bits)
    ).withColumns(
        {f"balance{n}": F.sum(deltas[n]).over(running_window) for n in THRESHOLDS}
    )
    running_stats = balances.withColumns(
        {f"low{n}": F.min(f"balance{n}").over(preceding_window) for n in THRESHOLDS}
    )
    if in_tiles:
        running_stats = running_stats.join(
            _compute_backlogs(balances, deltas), partition_keys
        )
    else:
        running_stats = running_stats.withColumns(
            {f"backlog{n}": F.lit(0) for n in THRESHOLDS}
        )
    resolved_digit = sum(
        F.expr(f"bigint(balance{n} < least(low{n}, -backlog{n}))") for n in THRESHOLDS
    )
    ranked = running_stats.withColumn(
        "rank", F.col("rank") + F.shiftleft(resolved_digit, shift)
    )
    ranked = ranked.select(events.columns)
    return materialize(ranked) if in_tiles else ranked


def _compute_backlogs(balances: DataFrame, deltas: Sequence[Column]) -> DataFrame:
    """Count the blocks up to each threshold that are pending at each tile's start, per group."""
    window = Window.partitionBy("group").orderBy("tile")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    tile_stats = (
        balances.groupBy("group", "tile")
        .agg(
            *(F.sum(deltas[n]).alias(f"change{n}") for n in THRESHOLDS),
            *(F.min(f"balance{n}").alias(f"low{n}") for n in THRESHOLDS),
        )
        .withColumns(
            {
                f"start{n}": F.zeroifnull(F.sum(f"change{n}").over(preceding_window))
                for n in THRESHOLDS
            }
        )
    )

    def build_backlog_column(n: int) -> Column:
        min_balance = F.min(F.col(f"start{n}") + F.col(f"low{n}")).over(
            preceding_window
        )
        return (F.col(f"start{n}") - F.least(min_balance, F.lit(0))).alias(
            f"backlog{n}"
        )

    return tile_stats.select("group", "tile", *map(build_backlog_column, THRESHOLDS))


def _with_slot(blocks: DataFrame, schedule: DataFrame, period: int) -> DataFrame:
    """Add each block's `slot` by joining to the period schedule.

    `schedule` is materialized, so Spark broadcasts it only if its measured size is small.
    """
    slot = _div(F.col("block"), F.col("quota")) * period + F.col("phase")
    keyed_blocks = blocks.withColumn("turn", F.col("block") % F.col("quota"))
    return keyed_blocks.join(schedule, ["lane", "turn"], "left").withColumn(
        "slot", slot
    )


def _release_slot(block: Column, quota: Column, period: int) -> Column:
    return _div(block * period, quota)


def _deadline_slot(block: Column, quota: Column, period: int) -> Column:
    return _div((block + 1) * period + quota - 1, quota)


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
