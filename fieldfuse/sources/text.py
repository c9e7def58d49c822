"""CSV and JSON readers and writers."""

import csv
import io

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    from_csv,
    inline,
    isnan,
    lit,
    monotonically_increasing_id,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from fieldfuse.operators.profiles import by_position, infer_types
from fieldfuse.sources.csv_records import read_records

# RFC 4180 quoting, with whitespace preserved.
CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Number of low bits in `monotonically_increasing_id` that hold the row index within a partition.
ROW_IN_TASK_BITS = 33


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with UTF-8 CSV files with headers. Nulls, NaN and empty strings all become empty fields."""
    positional_df = by_position(df)
    cleaned_df = positional_df.select(
        [
            _nan_to_null(col(name), dtype).alias(name)
            for name, dtype in positional_df.dtypes
        ]
    )
    if len({name.lower() for name in df.columns}) == len(df.columns):
        cleaned_df.toDF(*df.columns).write.csv(
            path, "overwrite", header=True, **CSV_OPTIONS
        )
        return
    # Spark's CSV writer rejects column names that differ only in case, so prepend the header to each partition instead.
    header, record = (
        to_csv(struct(*fields), CSV_OPTIONS)
        for fields in (map(lit, df.columns), cleaned_df.columns)
    )
    is_first_row = monotonically_increasing_id() % 2**ROW_IN_TASK_BITS == 0
    lines_df = cleaned_df.select(concat_ws("\n", when(is_first_row, header), record))
    if cleaned_df.isEmpty():
        lines_df = df.sparkSession.range(1, numPartitions=1).select(header)
    lines_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read UTF-8 CSV files with a header and an optional byte-order mark. Empty fields become null.

    Columns are matched to `schema` by name, so they may appear in any order. Other columns are inferred as the first
    of boolean, bigint, double and string that fits all their values, which requires an extra scan. NaN becomes null
    in inferred double columns; strings, including `NA`, are preserved as is.

    Large files are read in parallel, even if their fields or column names contain quoted line breaks.
    """
    header, records_df = read_records(spark, path)
    (column_names,) = csv.reader(io.StringIO(header, newline=""))
    declared_types = (
        {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        if schema
        else {}
    )
    positional_types = {
        f"_{position}": declared_types.get(name)
        for position, name in enumerate(column_names)
    }
    csv_schema = ", ".join(
        f"{column} {dtype or 'string'}" for column, dtype in positional_types.items()
    )
    # The generator blocks predicate pushdown, so downstream filters don't parse each record a second time.
    parsed_df = records_df.select(
        inline(array(from_csv("record", csv_schema, CSV_OPTIONS)))
    )
    undeclared_columns = [
        column for column, dtype in positional_types.items() if dtype is None
    ]
    inferred_types = zip(undeclared_columns, infer_types(parsed_df, undeclared_columns))
    typed_df = parsed_df.withColumns(
        {
            column: _nan_to_null(col(column).cast(dtype), dtype)
            for column, dtype in inferred_types
        }
    )
    return typed_df.toDF(*column_names)


def _nan_to_null(column: Column, dtype: str) -> Column:
    return when(~isnan(column), column) if dtype in ("double", "float") else column


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite `path` with JSON Lines. Null fields and NaN are written explicitly so that they round-trip."""
    df.write.mode("overwrite").json(path, ignoreNullFields=False)


def read_json(
    spark: SparkSession, path: str, schema: str, one_per_file: bool = False
) -> DataFrame:
    """Read JSON objects, one per line or one per file, failing on any record that doesn't match `schema`."""
    return spark.read.json(path, schema=schema, mode="FAILFAST", multiLine=one_per_file)
