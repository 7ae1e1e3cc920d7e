"""CSV ingestion with one record per line. Malformed lines are captured rather than dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from rollbook.functions.convert import safe_cast

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. The
# quantifiers are possessive so that a very long field doesn't overflow the regex engine's stack.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Chunk size for sorting a file's lines in parallel.
LINES_PER_PART = 2000


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of text files as (file_name, line). Large files are read in parallel."""
    # Spark reports a URI-encoded file name, where '+' is literal and must not decode to a space.
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return spark.read.text(folder).select(
        F.url_decode(encoded_name).alias("file_name"), F.col("value").alias("line")
    )


def restore_files(
    lines_df: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> DataFrame:
    """Restore files from archived (file_name, line_no, line_text) rows and read them back.

    Each file name produces one file in its own partition directory, with its lines in order.
    Chunks are sorted and concatenated in parallel, so the file's single writer task only copies
    assembled text. The result has the same schema as `read_lines`.
    """
    if lines_df.isEmpty():
        return lines_df.selectExpr("file_name", "line_text AS line")
    chunk_id = F.expr(f"line_no DIV {lines_per_part}").alias("part")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    (
        lines_df.groupBy(F.url_encode("file_name").alias("file"), chunk_id)
        .agg(F.array_join(sorted_lines["line_text"], "\n").alias("text"))
        .repartition("file")
        .sortWithinPartitions("file", "part")
        .drop("part")
        .write.partitionBy("file")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
    restored_df = lines_df.sparkSession.read.schema("value string, file string").text(
        folder
    )
    return restored_df.select(
        F.url_decode("file").alias("file_name"), F.col("value").alias("line")
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into file_name, the schema's columns and bad_line, skipping blanks and headers.

    Whitespace is preserved, backslashes are literal and empty fields become null. A line is
    malformed if it has invalid quoting, the wrong number of fields, or a type mismatch. In that
    case bad_line holds the raw text and the schema's columns are null. Spark's CSV reader isn't
    used because it accepts unclosed quotes and drops some control characters.
    """
    line = F.col("line")
    records_df = lines_df.filter(
        (F.trim(line) != "") & (line != ",".join(schema.names))
    )

    fields_df = records_df.select(
        "file_name",
        line.alias("bad_line"),
        line.rlike(
            rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(schema) - 1}}}\z"
        ).alias("_sound"),
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),")
        ).alias("_fields"),
    ).withColumns(
        {name: _unquote(f"get(_fields, {i})") for i, name in enumerate(schema.names)}
    )

    is_valid = F.col("_sound")
    typed_columns = {
        field.name: safe_cast(field.name, StringType(), field.dataType)
        for field in schema
    }
    for field in schema:
        if not isinstance(field.dataType, StringType):
            is_castable = typed_columns[field.name].isNotNull()
            if isinstance(field.dataType, IntegralType):
                is_castable &= F.col(field.name).rlike(INTEGER_PATTERN)
            is_valid &= F.isnull(field.name) | is_castable

    return fields_df.withColumn("_sound", is_valid).select(
        "file_name",
        *(
            F.when(F.col("_sound"), value).alias(name)
            for name, value in typed_columns.items()
        ),
        F.when(~F.col("_sound"), F.col("bad_line")).alias("bad_line"),
    )


def _unquote(field: str) -> Column:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return F.expr(f"""nullif(if(startswith({field}, '"'), {unquoted}, {field}), '')""")
