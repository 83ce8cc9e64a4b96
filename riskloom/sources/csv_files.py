"""Read and write CSV files with a header row, preserving string values exactly."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riskloom.functions.sql import quote

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 500_000,
}
# Spark reads a quoted empty string as null unless nullValue is set to a different string.
_NULL_TOKEN = "\x00null\x00"
_FILE_PATH_COL = "_metadata.file_path"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Read CSV files, lowercasing column names and converting empty fields and NaN to null.

    Columns are matched to ``schema`` by header name. Undeclared columns are kept, and their types
    are inferred in an extra pass. A malformed record fails the job.

    Large files are split across tasks, except for files with line breaks inside quoted fields,
    which are each read by a single task. Set ``single_line`` if there are no multiline records
    to skip the scan that detects them.
    """
    multiline_files = [] if single_line else _find_multiline_files(spark, path)

    def build_reader(multiline: bool = bool(multiline_files)) -> DataFrameReader:
        return spark.read.options(
            **_CSV_OPTIONS, multiLine=multiline, nullValue=_NULL_TOKEN, mode="FAILFAST"
        )

    declared_types = {field.name: field.dataType for field in schema or []}
    file_schema = build_reader(multiline=False).csv(path).schema
    columns = [name.lower() for name in file_schema.names]
    if missing_columns := sorted(set(declared_types) - set(columns)):
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    if set(columns) - set(declared_types):
        file_schema = build_reader().csv(path, inferSchema=True).schema
    types = [
        declared_types.get(name, field.dataType)
        for name, field in zip(columns, file_schema)
    ]
    read_schema = StructType(
        [StructField(name, dtype) for name, dtype in zip(file_schema.names, types)]
    )
    df = build_reader(multiline=False).csv(path, read_schema, enforceSchema=False)
    if multiline_files:
        is_multiline_file = F.col(_FILE_PATH_COL).isin(multiline_files)
        multiline_df = (
            build_reader()
            .csv(path, read_schema, enforceSchema=False)
            .filter(is_multiline_file)
        )
        df = df.filter(~is_multiline_file).union(multiline_df)
    df = df.toDF(*columns)
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.expr(f"nanvl({quote(name)}, NULL)") for name in float_columns}
    )


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write ``df`` to a new directory in the ``read_csv`` format, with nulls as empty fields.

    Gzip files are not splittable, so ``compressed`` output caps the number of records per file.
    """
    options = _CSV_OPTIONS | (_COMPRESSION_OPTIONS if compressed else {})
    df.write.options(**options, nullValue="", emptyValue='""').csv(path)


def _find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """List the files with a line break inside a quoted field, using a splittable text scan."""
    quote_count_sql = """octet_length(value) - octet_length(replace(value, '"'))"""
    unbalanced_lines_df = spark.read.text(path).filter(f"({quote_count_sql}) % 2 = 1")
    return [
        file
        for (file,) in unbalanced_lines_df.select(_FILE_PATH_COL).distinct().collect()
    ]
