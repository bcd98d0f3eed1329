"""Read source CSV files with an explicit schema, preserving the location and raw text of every malformed record.

Spark's CSV reader isn't suitable: it has no line numbers, tolerates malformed quoting and accepts decimals with too
many digits. Files are therefore read as text and parsed with Spark's built-in string functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from starloft.functions.dates import parse_timestamp
from starloft.functions.evaluation import with_columns_once
from starloft.functions.text import null_unless_matches
from starloft.sources.files import Folder

# Excludes the header and blank lines.
IS_RECORD = "line_no > 1 AND trim(raw_line) != ''"

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_TEXT_OPTIONS = {"recursiveFileLookup": "true"}
_SPLIT_SETTING = "spark.sql.files.minPartitionNum"


def _url_decode_path(path_part: Column) -> Column:
    return url_decode(replace(path_part, lit("+"), lit("%2B")))


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS source",
        "_metadata.file_block_start AS split",
        "value AS raw_line",
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files under a folder and number them with `number_lines`."""
    # Both passes must use the same file splits. By default these depend on the number of executors, which can change.
    if spark.conf.get(_SPLIT_SETTING, None) is None:
        spark.conf.set(_SPLIT_SETTING, spark.sparkContext.defaultParallelism)
    return number_lines(
        _with_file_metadata(spark.read.options(**_TEXT_OPTIONS).text(folder)), folder
    )


def stream_lines(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream the lines of files as they arrive under a folder. Pass each micro-batch to `number_lines`."""
    return _with_file_metadata(
        spark.readStream.schema("value string")
        .options(**_TEXT_OPTIONS, **options)
        .text(folder)
    )


def number_lines(text_df: DataFrame, folder: str) -> DataFrame:
    """Return each line with its `source` path, its `line_no` in that file, and its `file_name` relative to the folder.

    Large files are still read in parallel splits: a first pass counts each split's lines, and the counts
    of a file's preceding splits are added to a line's position within its own split.

    A large input may arrive as a `file_name=<name>` folder of part files, each with a header. All of its lines
    get that file name.
    """
    indexed_df = text_df.withColumn("position", monotonically_increasing_id())
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("source").orderBy("split")
    )
    prefix_pattern = (
        f"^[^/]*(//[^/]*)?(/[^/]+){{{Folder(text_df.sparkSession, folder).depth()}}}/"
    )
    relative_path = _url_decode_path(regexp_replace("source", prefix_pattern, ""))
    partition_value = _url_decode_path(
        _url_decode_path(regexp_extract("source", "/file_name=([^/]+)/", 1))
    )
    split_offsets = (
        indexed_df.groupBy("source", "split")
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "source",
            "split",
            coalesce(nullif(partition_value, lit("")), relative_path).alias(
                "file_name"
            ),
            (cumulative_lines - col("last_position")).alias("shift"),
        )
    )
    joined_df = indexed_df.join(split_offsets, ["source", "split"])
    return joined_df.selectExpr(
        "file_name", "source", "position + shift AS line_no", "raw_line"
    )


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields; null if its quoting is malformed. Most lines need only a plain split."""
    fields = regexp_extract_all(
        null_unless_matches(concat(line, lit(",")), f"(?:{_FIELD_PATTERN},)++"),
        lit(f"({_FIELD_PATTERN}),"),
    )

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def _cast_strict(text: Column, data_type: DataType) -> Column:
    """Cast a string to the given type, returning null if that would require rounding or lenient parsing."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return null_unless_matches(text, "-?[0-9]+").try_cast(data_type)
    if isinstance(data_type, DecimalType):
        number = null_unless_matches(
            text, f"-?[0-9]+(?:[.,][0-9]{{1,{data_type.scale}}})?"
        )
        return replace(number, lit(","), lit(".")).try_cast(data_type)
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text)
    raise TypeError(f"CSV fields of type {data_type.simpleString()} aren't supported")


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse numbered lines into records; headers and blank lines are skipped.

    Adds a typed column per schema field; `text`, a struct of the unquoted and trimmed values; and `reason`,
    which is null for a valid record. The reason is 'shape' for a wrong field count or malformed quoting,
    and 'value' if `bad_fields` lists fields that are invalid, or empty but not nullable.
    """
    trimmed_fields = ", ".join(
        f"nullif(trim(fields[{index}]), '') AS {name}"
        for index, name in enumerate(schema.names)
    )
    records = (
        lines.where(IS_RECORD)
        .withColumn("fields", _split_fields(col("raw_line")))
        .transform(
            with_columns_once,
            {
                "text": expr(
                    f"if(size(fields) = {len(schema)}, struct({trimmed_fields}), NULL)"
                )
            },
        )
        .drop("fields")
        .withColumns(
            {
                field.name: _cast_strict(col(f"text.{field.name}"), field.dataType)
                for field in schema
            }
        )
    )
    field_checks = ", ".join(
        f"if({field.name} IS NULL AND ({not field.nullable} OR text.{field.name} IS NOT NULL), '{field.name}', NULL)"
        for field in schema
    )
    validated_df = with_columns_once(
        records,
        {"bad_fields": expr(f"if(text IS NULL, NULL, concat_ws(',', {field_checks}))")},
    )
    reason = expr(
        "CASE WHEN bad_fields IS NULL THEN 'shape' WHEN bad_fields != '' THEN 'value' END"
    )
    return validated_df.withColumns(
        {"reason": reason, "bad_fields": expr("nullif(bad_fields, '')")}
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all CSV files under a folder and parse them with `parse_records`."""
    return parse_records(read_lines(spark, folder), schema)
