"""Directory listing and small-file I/O on any file system that Spark supports (local, HDFS, object stores)."""

import json
import re
import uuid
import weakref
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

MAX_DOCUMENT_BYTES = 16 * 1024 * 1024

# Paths that each running Spark application has reserved and is therefore allowed to delete.
_reserved_paths = weakref.WeakKeyDictionary()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as Spark reports it: absolute, with a scheme and no trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_write_complete(spark: SparkSession, table: str) -> bool:
    """Return whether the folder `table` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{table}/_SUCCESS")


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def list_child_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of the entries named `{prefix}N` in `folder`, in ascending order."""
    matches = (
        re.fullmatch(re.escape(prefix) + r"(\d+)", name)
        for name in children(spark, folder)
    )
    return sorted(int(match[1]) for match in matches if match)


def reserve_path(spark: SparkSession, path: str) -> str:
    """Register `path` as owned by this application and return it. The path must not exist yet."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    _reserved_paths.setdefault(spark.sparkContext, set()).add(qualify_path(spark, path))
    return path


def remove_if_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder only if this application reserved it with `reserve_path`."""
    owned_paths = _reserved_paths.get(spark.sparkContext, set())
    path = qualify_path(spark, path)
    if path in owned_paths:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        owned_paths.remove(path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` and delete it when the `with` block exits."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def write_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small document as UTF-8 JSON, using a temporary file so that partial writes are never visible."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(json.dumps(document, ensure_ascii=False, indent=2).encode())
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, temp_path, hadoop_path, rename_options)


def read_json_document(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} is missing")
    if fs.getFileStatus(hadoop_path).getLen() > MAX_DOCUMENT_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_DOCUMENT_BYTES} bytes that a settings file may have"
        )
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))
