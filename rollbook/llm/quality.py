"""Quality filtering: per-document metrics and per-host boilerplate line removal.

Uses only Spark built-in functions, so no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import (
    column,
    let,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from rollbook.runtime import materialize

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """A line is boilerplate if it appears in more than `line_documents` of a host's documents and
    in more than `line_percent` of them. If `line_percent` is 0, only the count applies, regardless
    of the size of the host. The other thresholds apply per document.
    """

    min_words: int = 50
    repeat_percent: float = 50
    line_documents: int = 3
    line_percent: float = 1
    removed_percent: float = 50

    def __post_init__(self):
        if self.line_percent < 0:
            raise ValueError("line_percent can't be negative")


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Add the METRIC_COLUMNS, `base_failed`, `n_removed_lines`, `clean_text` and the `kept` flag.

    A document fails the base rules if it has too few words, or too many in repeated trigrams.
    Lines are compared in lower case, with numbers and whitespace normalised. Each host's
    boilerplate lines are removed from `clean_text`. A document is kept if it passes the base rules
    and boilerplate makes up at most `removed_percent` of its characters.

    Exact copies and duplicate rows count as one document, so duplicating a text can't turn it into
    boilerplate; deduplication is a separate step. A null or empty text gets zero metrics and fails,
    and long texts are not truncated. Null hosts are grouped as one host. Returns one row per input
    row, so empty input gives empty output. Other columns, including ids, don't affect the result
    and are passed through, unless an output column has the same name.

    Metrics are computed map-side. Texts are shuffled, once, only if the caller selects a text
    column and the list of lines to remove is too large to broadcast.
    """
    keyed_df = docs.select(
        *alias_passthrough_columns(docs),
        F.coalesce(column(text_column).cast("string"), F.lit("")).alias("text"),
        F.xxhash64(column(host_column)).alias("host"),
    ).withColumn("document", F.xxhash64("text"))
    # Use a generator so that a downstream filter on `kept` doesn't recompute the metrics.
    metrics_df = keyed_df.select("*", F.inline(F.array(_compute_metrics())))
    joined_df = metrics_df.join(
        _find_boilerplate(keyed_df, thresholds), ["host", "document"], "left"
    )
    base_failed = (F.col("n_words") < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.repeat_percent * F.col("n_words")
    )
    removed_chars = F.zeroifnull("removed_chars")
    too_much_removed = 100.0 * removed_chars > F.col("chars") * float(
        thresholds.removed_percent
    )
    return restore_passthrough_columns(
        joined_df,
        **{name: name for name in METRIC_COLUMNS},
        base_failed=base_failed,
        n_removed_lines=F.zeroifnull(F.array_size("removed")).cast("bigint"),
        clean_text=_clean_text(),
        kept=~base_failed & ~too_much_removed,
    )


def _find_boilerplate(df: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the sorted indices of `removed` lines, and `removed_chars`, per (host, document).

    Lines are matched by a join on (host, line), so no array is longer than its own document,
    however much boilerplate a host has. Both sides of each join are materialized first, so Spark
    broadcasts only if the actual size is small, and can otherwise split a skewed host, line or text.
    """
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("place", "content")
    lines = materialize(
        df.select("host", "document", exploded_lines)
        .filter(F.col("content").rlike(WORD_PATTERN))
        .withColumns(
            {"line": _line_hash(F.col("content")), "chars": F.length("content")}
        )
        .drop("content")
    )
    doc_count = F.count_distinct("document")
    host_counts = materialize(
        lines.groupBy("host").agg(doc_count.alias("host_documents"))
    )
    boilerplate_lines = materialize(
        lines.groupBy("host", "line")
        .agg(doc_count.alias("documents"))
        .filter(F.col("documents") > thresholds.line_documents)
        .join(host_counts, "host")
        .filter(
            100 * F.col("documents") > thresholds.line_percent * F.col("host_documents")
        )
        .select("host", "line")
    )
    return materialize(
        lines.join(boilerplate_lines, ["host", "line"])
        .groupBy("host", "document")
        .agg(F.sort_array(F.collect_set(F.struct("place", "chars"))).alias("found"))
        .select(
            "host",
            "document",
            F.col("found.place").alias("removed"),
            F.aggregate("found.chars", F.lit(0), lambda acc, n: acc + n).alias(
                "removed_chars"
            ),
        )
    )


def _line_hash(line: Column) -> Column:
    normalised = F.regexp_replace(
        F.regexp_replace(F.lower(line), "[0-9]+", "0"), WHITESPACE_PATTERN, " "
    )
    return F.xxhash64(F.trim(normalised))


def _clean_text() -> Column:
    """Return the text without its `removed` lines."""
    removed = F.col("removed")
    retained_lines = F.filter(
        F.split("text", "\n"),
        lambda _, index: removed.isNull() | ~_in_sorted_array(index, removed),
    )
    return F.concat_ws("\n", retained_lines)


def _in_sorted_array(value: Column, sorted_array: Column) -> Column:
    """Test membership by binary search, resolving one bit of the value's index per step."""

    def search_step(index: Column, bit: Column) -> Column:
        probe = index + F.pow(2, bit).cast("int")
        return F.when(F.get(sorted_array, probe) <= value, probe).otherwise(index)

    bits = F.sequence(F.ceil(F.log2(F.size(sorted_array))), F.lit(0))
    return sorted_array[F.aggregate(bits, F.lit(0), search_step)] == value


def _compute_metrics() -> Column:
    non_blank_lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
            let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            _count_repeated_words(words),
            F.length("text"),
        )
        fields = zip(values, (*METRIC_COLUMNS, "chars"), strict=True)
        return F.struct(*(value.cast("bigint").alias(name) for value, name in fields))

    return let(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    N-grams are first sorted as packed integers: hash in the high bits, position in the low bits.
    Only those that share a hash are built as strings and sorted again, which makes the count exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    packed_ngrams = F.transform(
        F.slice(words, REPEAT_WINDOW, F.size(words)),
        lambda _, start: F.shiftleft(F.hash(*get_ngram(start)).cast("bigint"), 32)
        + start,
    )
    candidates = _filter_duplicate_keys(
        packed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    repeats = _filter_duplicate_keys(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    positions = F.transform(
        repeats["start"], lambda i: F.sequence(i, i + REPEAT_WINDOW - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. Values must sort primarily by key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, index: (key(value) == key(F.get(sorted_values, index - 1)))
            | (key(value) == key(F.get(sorted_values, index + 1))),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)
