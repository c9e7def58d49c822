"""Read photo archives as DataFrames of `path`, `modified_at`, `n_bytes` and `content`.

An archive is either a folder with one subfolder per class, or the same files packed into a Parquet table.
Prefer the table beyond a few million photos: a folder has to be listed and opened file by file.

Spark's file sources skip empty files and names that start with `_` or `.`, such as a camera's `_DSC0001.JPG`.
Folders are therefore listed and read on the executors, using the functions in `ArchiveFiles.java`.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    length,
    lit,
    substr,
    timestamp_millis,
)

from fieldfuse.operators.joins import filter_by_keys
from fieldfuse.runtime import MIB, checkpoint_to_shared_dir, create_local_df, task_count
from fieldfuse.sources import files
from fieldfuse.sources.jvm import register_file_udf, create_file_helper
from fieldfuse.sources.tables import read_with_schema

log = logging.getLogger(__name__)

LISTING_SCHEMA = "file string, modified_millis bigint, n_bytes bigint"
TASK_BYTES = 128 * MIB

# Change detection columns: a photo is considered unchanged if all of these match.
PHOTO_VERSION_COLUMNS = ["path", "modified_at", "n_bytes"]

# Matches paths with an empty, `.` or `..` segment. These never occur in an archive and could allow path traversal.
NON_CANONICAL_PATH_PATTERN = r"(\A|/)\.{0,2}(/|\z)"


def is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_photos(
    spark: SparkSession, path: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """Read a photo table if `path` ends in `.parquet`, otherwise a photo folder."""
    if is_parquet_path(path):
        return with_file_size(read_with_schema(spark, path, "photo_files"))
    return read_photo_folder(spark, path, folders)


def read_photos_by_path(paths_df: DataFrame, archive_path: str) -> DataFrame:
    """Read the photos matching the distinct `path` values in `paths_df`, without listing any folders."""
    spark = paths_df.sparkSession
    if is_parquet_path(archive_path):
        return filter_by_keys(read_photos(spark, archive_path), paths_df.select("path"))
    root = resolve_existing_root(spark, archive_path)
    canonical_df = paths_df.filter(
        ~col("path").rlike(NON_CANONICAL_PATH_PATTERN)
    ).repartition(task_count(spark), "path")
    file_status = register_file_udf(spark, "ArchiveFiles$DescribeFile", LISTING_SCHEMA)(
        concat(lit(f"{root}/"), "path")
    )
    return load_listed_photos(
        canonical_df.select(inline(array(file_status))).dropna(), root
    )


def with_file_size(photos_df: DataFrame) -> DataFrame:
    return photos_df.select(
        "path",
        "modified_at",
        length("content").cast("bigint").alias("n_bytes"),
        "content",
    )


def read_photo_folder(
    spark: SparkSession, root: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """Recursively read every file under `root`, with paths relative to it.

    If `folders` is given, only those are scanned, one task per folder. Missing folders are logged and skipped.
    Files are not opened unless `content` is used.
    """
    root = resolve_existing_root(spark, root)
    scan_paths = (
        [root] if folders is None else _filter_existing_folders(spark, root, folders)
    )
    folders_df = create_local_df(
        spark, ({"folder": path} for path in scan_paths), "folder string"
    )
    listing_df = checkpoint_to_shared_dir(
        list_files(folders_df.repartition(max(len(scan_paths), 1)))
    )
    n_tasks = math.ceil((listing_df.agg(F.sum("n_bytes")).first()[0] or 0) / TASK_BYTES)
    return load_listed_photos(
        listing_df.repartition(
            max(n_tasks, spark.sparkContext.defaultParallelism), "file"
        ),
        root,
    )


def resolve_existing_root(spark: SparkSession, root: str) -> str:
    root = files.qualify_path(spark, root)
    if not files.exists(spark, root):
        raise FileNotFoundError(f"photo archive {root} is missing")
    return root


def list_files(folders_df: DataFrame) -> DataFrame:
    """Return a `LISTING_SCHEMA` row for each file under the folders in the first column. Also supports streams.

    Direct children are listed first and repartitioned, so that subfolders are traversed in parallel.
    """
    spark = folders_df.sparkSession
    sql = spark._jvm.org.apache.spark.sql
    encoder = sql.Encoders.row(sql.types.StructType.fromDDL(LISTING_SCHEMA))
    list_children = create_file_helper(spark, "ArchiveFiles$ListChildren")
    walk = create_file_helper(spark, "ArchiveFiles$ListFolder")
    children = folders_df._jdf.flatMap(list_children, encoder).repartition(
        task_count(spark)
    )
    return DataFrame(children.flatMap(walk, encoder), spark)


def load_listed_photos(
    listing_df: DataFrame, root: str, *extra_columns: Column
) -> DataFrame:
    """Convert a file listing into archive rows. `root` must be fully qualified."""
    return listing_df.select(
        substr("file", lit(len(root) + 2)).alias("path"),
        timestamp_millis("modified_millis").cast("timestamp_ntz").alias("modified_at"),
        "n_bytes",
        register_file_udf(listing_df.sparkSession, "ArchiveFiles$ReadFile", "binary")(
            "file"
        ).alias("content"),
        *extra_columns,
    )


def _filter_existing_folders(
    spark: SparkSession, root: str, names: Sequence[str]
) -> list[str]:
    folders = []
    for folder in (f"{root}/{name}" for name in names):
        if files.exists(spark, folder):
            folders.append(folder)
        else:
            log.warning("class folder %s is missing; the class gets no photos", folder)
    return folders
