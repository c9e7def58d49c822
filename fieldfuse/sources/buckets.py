"""Read and write Parquet folders that are bucketed and sorted by a key.

Bucketing enables shuffle-free joins on the key and bucket pruning for filters on it. Spark keeps bucket metadata only
in its catalog, so a folder is temporarily registered as an external table while it is written or opened.
Dropping that table leaves the files intact.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from fieldfuse.sources import files


def get_max_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))


def is_bucketed(df: DataFrame) -> bool:
    """Return whether `df` is bucketed, based on the bucket ID suffix in the name of its first input file."""
    input_files = df._jdf.inputFiles()
    return (
        len(input_files) > 0
        and re.search(r"_\d{5,}\.[^/]*\Z", input_files[0]) is not None
    )


def repartition_by_bucket(
    df: DataFrame, key: str, n_buckets: int, n_tasks: int
) -> DataFrame:
    """Assign each bucket to one of at most `n_tasks` partitions, to minimize the number of output files."""
    return df.repartitionById(
        max(1, min(n_tasks, n_buckets)), pmod(F.hash(key), lit(n_buckets))
    )


def write_bucketed(
    df: DataFrame, path: str, key: str, n_buckets: int, options: Mapping[str, object]
) -> None:
    """Write a new bucketed folder without a shuffle. Each task writes a file for each bucket in its partition."""
    with _temp_catalog_table(df.sparkSession) as table_name:
        writer = df.write.format("parquet").options(
            path=files.qualify_path(df.sparkSession, path), **options
        )
        writer.bucketBy(n_buckets, key).sortBy(key).saveAsTable(table_name)


def read_bucketed(
    spark: SparkSession,
    parent: str,
    subfolders: Sequence[str],
    schema: str,
    key: str,
    n_buckets: int,
) -> DataFrame:
    """Read `subfolders` of `parent` as one table. They must share the same bucket spec."""
    pattern = f"{files.escape_glob(files.qualify_path(spark, parent))}/{{{','.join(subfolders)}}}"
    location = pattern.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as table_name:
        bucket_spec = f"CLUSTERED BY (`{key}`) INTO {n_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"fieldfuse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
