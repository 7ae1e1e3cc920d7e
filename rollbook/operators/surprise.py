"""Row-level anomaly scoring based on value frequencies within the same table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.groups import with_group_totals
from rollbook.runtime import checkpoint, materialize

# A value is anomalous if it is this many times rarer than the mode, or shared by this many rows.
ANOMALY_RATIO = 20


@dataclass(frozen=True, eq=False)
class RareValueSignal:
    """Flags values that are rare among rows with the same `given` value."""

    value: Column
    given: Column | None = None


@dataclass(frozen=True, eq=False)
class SharedValueSignal:
    """Flags values that should be unique to a person but appear in many rows."""

    value: Column


def score_rows(
    df: DataFrame,
    keep_columns: Sequence[str],
    signals: Mapping[str, RareValueSignal | SharedValueSignal],
) -> DataFrame:
    """Return each row's `keep_columns`, anomaly `score` and `reasons` (most anomalous first).

    A rare value contributes log(mode count / value count), and a shared value log(value count).
    Normal values contribute nothing, which keeps the table of anomalous values that is joined
    back small.
    """
    signal_hashes = (
        _hash_signal(index, signal) for index, signal in enumerate(signals.values())
    )
    row_id = F.monotonically_increasing_id().alias("_row")
    hashed = checkpoint(
        df.select(*keep_columns, row_id, F.array(*signal_hashes).alias("_observations"))
    )
    observations = hashed.selectExpr(
        "_row", "posexplode(_observations) AS (signal, seen)"
    )

    shared_indices = [
        i
        for i, signal in enumerate(signals.values())
        if isinstance(signal, SharedValueSignal)
    ]
    anomalous_values = materialize(
        _find_anomalous_values(observations, F.col("signal").isin(shared_indices))
    )

    # Each row has at most one anomaly per signal, which bounds the size of the collected list.
    anomaly = F.struct(
        "surprise", F.get(F.lit(list(signals)), "signal").alias("reason")
    )
    row_anomalies = (
        observations.join(anomalous_values, F.expr("seen.value = value"))
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list(anomaly), asc=False).alias("_findings"))
    )
    return hashed.join(row_anomalies, "_row", "left").selectExpr(
        *keep_columns,
        "coalesce(aggregate(_findings.surprise, 0D, (total, more) -> total + more), 0) AS score",
        "concat_ws(',', _findings.reason) AS reasons",
    )


def _hash_signal(index: int, signal: RareValueSignal | SharedValueSignal) -> Column:
    """Hash a signal's context and value so that all signals share one schema."""
    group_columns = (
        [signal.given]
        if isinstance(signal, RareValueSignal) and signal.given is not None
        else []
    )
    context = F.xxhash64(F.lit(index), *group_columns)
    return F.struct(
        context.alias("context"), F.xxhash64(context, signal.value).alias("value")
    )


def _find_anomalous_values(observations: DataFrame, is_shared: Column) -> DataFrame:
    """Return the hash (`value`) and score (`surprise`) of each anomalous value."""
    count = F.col("count")
    counts = observations.groupBy("signal", "seen.context", "seen.value").count()
    candidates = counts.filter(~is_shared | (count >= ANOMALY_RATIO))
    ratio = F.when(is_shared, count).otherwise(F.col("commonest") / count)
    return (
        with_group_totals(candidates, ["context"], commonest=F.max(count))
        .filter(ratio >= ANOMALY_RATIO)
        .select("value", F.ln(ratio).alias("surprise"))
    )
