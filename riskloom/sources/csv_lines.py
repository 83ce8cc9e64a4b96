"""Strict parsing of raw CSV lines, for input files that may contain malformed records.

The input has one row per line: ``file_name``, ``line_no`` (1 is the header) and ``line_text``.
Spark's CSV reader repairs stray quotes and pads short lines. This module flags them instead.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from riskloom.functions.parsing import parse_double, parse_integer

# A field is either fully quoted with inner quotes doubled, or contains no quotes or commas.
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_lines(lines_df: DataFrame, field_count: int) -> DataFrame:
    """Drop header and empty lines, and add a ``fields`` array of unquoted field values.

    ``fields`` is null unless the line has exactly ``field_count`` well-formed fields. Most lines
    have no quotes and take a fast path that splits on commas without regex matching.
    """
    raw_line = F.col("line_text")
    line = F.when(
        raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1)
    ).otherwise(raw_line)
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    fields = F.when(~raw_line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(quoted_fields, _unquote),
    )
    return (
        lines_df.filter((F.col("line_no") != 1) & ~raw_line.isin("", "\r"))
        .withColumn("fields", fields)
        .withColumn("fields", F.when(F.size("fields") == field_count, F.col("fields")))
    )


def parse_lines(
    lines_df: DataFrame, schema: StructType, required: Sequence[str]
) -> DataFrame:
    """Parse data lines into the typed columns of ``schema`` and flag errors in ``problem``.

    ``problem`` names the first failed check: ``shape`` for a wrong field count or invalid quoting,
    ``number`` for an unparseable number, or ``key`` for an empty required column. All parsed
    columns are null for invalid lines.
    """
    raw_values = {
        name: F.get("fields", position) for position, name in enumerate(schema.names)
    }
    typed_values = {
        field.name: _cast_field(raw_values[field.name], field.dataType)
        for field in schema
    }
    error_type = (
        F.when(F.isnull("fields"), "shape")
        .when(
            _any(
                F.isnull(name) & (raw_value != "")
                for name, raw_value in raw_values.items()
            ),
            "number",
        )
        .when(_any(map(F.isnull, required)), "key")
    )
    parsed_df = (
        split_lines(lines_df, len(schema))
        .withColumns(typed_values)
        .withColumn("problem", error_type)
    )
    is_valid = F.isnull("problem")
    value_columns = [F.when(is_valid, F.col(name)).alias(name) for name in schema.names]
    return parsed_df.select(*lines_df.columns, "problem", *value_columns)


def infer_field_types(lines_df: DataFrame, field_count: int) -> DataFrame:
    """Infer ``bigint``, ``double`` or ``string`` per file and field from all well-formed lines.

    A single missing value widens an integer field to ``double``, and a single non-numeric value
    widens it to ``string``.
    """
    fields_df = (
        split_lines(lines_df, field_count)
        .select("file_name", F.posexplode_outer("fields").alias("position", "text"))
        .filter(F.col("position").isNotNull())
    )
    counts_df = fields_df.groupBy("file_name", "position").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("text") != "").alias("value_count"),
        F.count(parse_integer(F.col("text"))).alias("integers"),
        F.count(parse_double(F.col("text"))).alias("doubles"),
    )
    inferred_type = (
        F.when(F.col("integers") == F.col("lines"), "bigint")
        .when(F.col("doubles") == F.col("value_count"), "double")
        .otherwise("string")
    )
    return counts_df.select(
        "file_name",
        (F.col("position") + 1).alias("field_position"),
        inferred_type.alias("inferred_type"),
        "value_count",
        (F.col("lines") - F.col("value_count")).alias("missing_count"),
    )


def _any(conditions: Iterable[Column]) -> Column:
    """Return a boolean column that is true if any condition is true.

    Using a higher-order function also breaks up whole-stage code generation. Otherwise, parsing
    and validating all fields would be fused into one method too large for the JVM to compile.
    """
    return F.exists(F.array(F.lit(False), *conditions), lambda condition: condition)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _cast_field(raw_value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, IntegralType):
        return parse_integer(raw_value, dtype.simpleString())
    if isinstance(dtype, DoubleType):
        return parse_double(raw_value)
    if isinstance(dtype, StringType):
        return F.when(raw_value != "", raw_value)
    raise TypeError(f"CSV lines cannot hold {dtype.simpleString()}")
