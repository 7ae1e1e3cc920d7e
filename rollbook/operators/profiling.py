"""Column profiling: missing values, text quality, numeric ranges, formats and drift."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.missing import finite_or_null, is_missing_sql
from rollbook.functions.quoting import quote_identifier, quote_literal
from rollbook.functions.text import shape
from rollbook.operators.bags import count_row_occurrences, count_row_occurrences_by_bag
from rollbook.operators.groups import fill_missing_groups, with_group_totals, with_share
from rollbook.operators.quantiles import values_at_ranks
from rollbook.runtime import checkpoint, union_all


def unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot all columns into (column_name, value) rows, including nulls."""
    return df.unpivot([], df.columns, "column_name", "value")


def fill_missing_profile_rows(
    profile_df: DataFrame, columns: Iterable[str], zeroed: list[str]
) -> DataFrame:
    """Ensure the profile has a row for each column, even if the profiled table was empty."""
    return fill_missing_groups(
        profile_df, ["column_name"], [(name,) for name in columns], zeroed
    )


def missing_counts_of_views(views_df: DataFrame, count_nan: bool = True) -> DataFrame:
    """Compute `missing_counts` for several tables derived from one input, in a single pass.

    Each column of `views_df` is a struct that holds a row of the table of that name, or is null
    where that table doesn't have the row.
    """
    entries = []
    for view in views_df.schema:
        table = quote_identifier(view.name)
        for position, field in enumerate(view.dataType, start=1):
            column = quote_identifier(view.name, field.name)
            missing_sql = (
                is_missing_sql(column, field.dataType)
                if count_nan
                else f"{column} IS NULL"
            )
            entries.append(f"""named_struct(
                    'table_name', {quote_literal(view.name)},
                    'column_name', {quote_literal(field.name)},
                    'position', {position},
                    'dtype', {quote_literal(field.dataType.simpleString())},
                    'row_count', count({table}),
                    'missing', count(CASE WHEN {missing_sql} THEN {table} END))""")
    return views_df.selectExpr(f"array({', '.join(entries)}) AS entries").select(
        F.inline("entries")
    )


def missing_counts(
    tables: Mapping[str, DataFrame], count_nan: bool = True
) -> DataFrame:
    """Return the position, type, row count and missing value count of each table's columns."""
    return union_all(
        missing_counts_of_views(df.select(F.struct("*").alias(name)), count_nan)
        for name, df in tables.items()
    )


def text_profile(df: DataFrame) -> DataFrame:
    """Profile string columns: null, empty, padded, non-ASCII and distinct counts, and lengths."""
    conditions = {
        "null_count": "value IS NULL",
        "empty_count": "value = ''",
        "padded_count": "value != trim(value)",
        "non_ascii_count": "octet_length(value) != length(value)",
    }
    profile_df = (
        count_row_occurrences(unpivot_columns(df))
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"sum(if({cond}, copies, 0)) AS {name}")
                for name, cond in conditions.items()
            ),
            F.count("value").alias("distinct_count"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    return fill_missing_profile_rows(
        profile_df, df.columns, [*conditions, "distinct_count"]
    )


def numeric_profile(df: DataFrame) -> DataFrame:
    """Profile numeric columns: counts by value category and summary statistics of finite values."""
    numeric_df = df.select(*(F.col(name).cast("double") for name in df.columns))
    counts_df = checkpoint(
        count_row_occurrences(unpivot_columns(numeric_df)).withColumn(
            "number", finite_or_null("value")
        )
    )
    summary_df = counts_df.groupBy("column_name").agg(
        F.expr("sum(if(value IS NULL, copies, 0)) AS null_count"),
        F.expr(
            "sum(if(value IS NOT NULL AND number IS NULL, copies, 0)) AS non_finite_count"
        ),
        F.expr("sum(if(number IS NOT NULL, copies, 0)) AS value_count"),
        F.expr("sum(if(number < 0, copies, 0)) AS negative_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )

    finite_df = counts_df.filter("number IS NOT NULL")
    medians_df = values_at_ranks(
        finite_df,
        "column_name",
        "number",
        "copies",
        lower=lambda size: F.floor((size + 1) / 2),
        upper=lambda size: F.floor(size / 2) + 1,
    ).selectExpr("column_name", "(lower + upper) / 2 AS median_value")

    # Centre on the median for numerical stability: it is within one standard deviation of the mean.
    first_moment = "sum((number - median_value) * copies) / sum(copies)"
    second_moment = "sum(pow(number - median_value, 2) * copies) / sum(copies)"
    stats_df = (
        finite_df.join(medians_df, "column_name")
        .groupBy("column_name")
        .agg(
            F.expr("sum(number * copies) / sum(copies) AS mean_value"),
            F.first("median_value").alias("median_value"),
            F.expr(f"sqrt({second_moment} - pow({first_moment}, 2)) AS stddev_value"),
        )
    )
    profile_df = summary_df.join(stats_df, "column_name", "left")
    count_cols = ["null_count", "non_finite_count", "value_count", "negative_count"]
    return fill_missing_profile_rows(profile_df, df.columns, count_cols)


def format_profile(df: DataFrame) -> DataFrame:
    """Return the row count, share and minimum value per string column and format pattern."""
    patterns_df = (
        unpivot_columns(df)
        .filter("value IS NOT NULL")
        .groupBy("column_name", shape("value").alias("shape"))
        .agg(F.count("*").alias("row_count"), F.min("value").alias("example"))
    )
    return with_share(patterns_df, ["column_name"], "row_count", "share").select(
        "column_name", "shape", "row_count", "share", "example"
    )


def compute_drift(prior_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute both null rates, new and lost value counts, and total variation distance per column."""
    counts_df = count_row_occurrences_by_bag(
        {"before": unpivot_columns(prior_df), "after": unpivot_columns(current_df)}
    )
    shares_df = with_group_totals(
        counts_df, ["column_name"], all_before=F.sum("before"), all_after=F.sum("after")
    ).withColumns(
        {
            "share_before": F.try_divide("before", "all_before"),
            "share_after": F.try_divide("after", "all_after"),
        }
    )
    profile_df = shares_df.groupBy("column_name").agg(
        F.expr("sum(share_before * int(value IS NULL)) AS prior_null_share"),
        F.expr("sum(share_after * int(value IS NULL)) AS current_null_share"),
        F.expr("count_if(value IS NOT NULL AND before = 0) AS new_values"),
        F.expr("count_if(value IS NOT NULL AND after = 0) AS lost_values"),
        # The share increases add up to half the total absolute change; this form sums only integers.
        F.expr("""try_divide(sum(if(share_after > share_before, after, 0)), sum(after))
               - try_divide(sum(if(share_after > share_before, before, 0)), sum(before))
               AS distance"""),
    )
    return fill_missing_profile_rows(
        profile_df, prior_df.columns, ["new_values", "lost_values"]
    )
