"""Spark runtime utilities: shared storage, code distribution, size checks and concurrent actions."""

import functools
import gc
import math
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldfuse.sources import files

T = TypeVar("T")

MIB = 1024 * 1024
MAX_FETCH_BYTES = 512 * MIB
MAX_CONCURRENT_ACTIONS = 8

# Typical maximum size of a Parquet row group, which cannot be split across tasks.
SPREAD_BYTES_PER_CORE = 128 * MIB

_ship_lock = threading.Lock()
_shipped_contexts = weakref.WeakSet()
_broadcasts = weakref.WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="fieldfuse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return files.qualify_path(spark, shared_dir)


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_code_archive(extension: str, members: Mapping[str, bytes]) -> str:
    """Zip code under the SparkFiles root directory, so Spark can serve it to current and future executors."""
    path = Path(
        SparkFiles.getRootDirectory(),
        "packed",
        f"fieldfuse-{uuid.uuid4().hex}.{extension}",
    )
    path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for member, content in members.items():
            archive.writestr(member, content)
    return str(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already submitted as a zip via `--py-files`."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        modules = {
            module.relative_to(package_dir.parent).as_posix(): module.read_bytes()
            for module in package_dir.rglob("*.py")
        }
        spark.sparkContext.addPyFile(create_code_archive("zip", modules))
        _shipped_contexts.add(spark.sparkContext)


def retain_freed_memory() -> None:
    """Make glibc retain freed memory. Call at the start of a task that allocates many short-lived arrays.

    Freeing a block this large raises glibc's dynamic mmap and trim thresholds. Until then, freed memory is returned
    to the OS, so every image and training step page-faults on its temporary arrays again, which doubles its cost.
    """
    np.empty(16 * MIB, np.uint8)


@functools.cache
def freeze_imports() -> None:
    """Exclude existing objects from garbage collection. Runs once per worker.

    Call at the start of a task, before it holds any data. The collection that follows every task otherwise scans all
    pandas, Arrow and PySpark objects, which can take longer than a short task. Later objects are still collected.
    """
    gc.collect()
    gc.freeze()


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` for the duration of a `with` block, skipping keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def broadcast_once(
    spark: SparkSession, owner: object, key: Hashable, value: object
) -> Broadcast:
    """Broadcast `value`, caching the broadcast by `owner` and `key` until `owner` is garbage collected."""
    cache = _broadcasts.setdefault(owner, {})
    if (spark.sparkContext, key) not in cache:
        cache[spark.sparkContext, key] = spark.sparkContext.broadcast(value)
    return cache[spark.sparkContext, key]


def task_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a table is its total file size. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the size of `df` as JSON, avoiding underestimates from compression or plan statistics. Triggers a job."""
    return df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def repartition_if_small(
    df: DataFrame, key: str, source: DataFrame | None = None, least_tasks: int = 1
) -> DataFrame:
    """Repartition `df` before expensive per-row work if its input is too small to use all cores.

    Spark sizes partitions by bytes, so a few megabytes of photos would be decoded and embedded on one core.
    Large inputs already have enough partitions and are not shuffled. After a join, where Spark's size estimate
    is unreliable, pass the larger input as `source`.

    If one task per core would run too long, set a minimum with `least_tasks`, rounded up to a multiple of the cores.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * max(1, math.ceil(least_tasks / n_cores))
    if (
        estimate_size_bytes(df if source is None else source)
        > n_partitions * SPREAD_BYTES_PER_CORE
    ):
        return df
    return df.repartition(n_partitions, xxhash64(key))


def collect_small_table(df: DataFrame, description: str, max_rows: int) -> pa.Table:
    """Collect a lookup or model table to the driver, raising ValueError if it exceeds the size or row limit."""
    limited = df.limit(max_rows + 1)
    if (
        estimate_size_bytes(df) > MAX_FETCH_BYTES
        and measure_size_bytes(limited) > MAX_FETCH_BYTES
    ):
        raise ValueError(f"{description} is larger than {MAX_FETCH_BYTES // MIB} MiB")
    arrow_table = limited.toArrow()
    if arrow_table.num_rows > max_rows:
        raise ValueError(f"{description} has more than {max_rows} rows")
    return arrow_table


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of in-memory records."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(pa.Table.from_pylist(list(records), arrow_schema))


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
