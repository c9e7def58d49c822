"""Shared Spark helpers for the corpus operators: materialization, size-bounded text batches and row identity."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldfuse import runtime
from fieldfuse.functions.draws import RandomDraws
from fieldfuse.llm.arrays import lengths_to_offsets, run_start_mask
from fieldfuse.operators.joins import join_lookup
from fieldfuse.runtime import MIB
from fieldfuse.sources import files

Store = Callable[[DataFrame], DataFrame]
Columns = Mapping[str, object]

SLICE_BYTES = MIB
SPREAD_BYTES_PER_CORE = 4 * MIB
MAX_BROADCAST_ROWS = 100_000
SIEVE_WORDS = 2**20

# Small row groups keep reader memory low even when a single row holds megabytes.
STEP_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * MIB),
    "parquet.page.size.row.check.min": "1",
}

STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once it is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Text data fills Arrow batches to the limit, and the JVM and the Python worker each hold several copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared directory, so that it survives executor loss."""
    return _materialize_step(df, runtime.new_shared_path(df.sparkSession, label))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `stored` whose tables are deleted when the `with` block exits."""
    step_ids = itertools.count()
    with files.temporary_folder(spark, runtime.get_shared_dir(spark)) as temp_dir:
        yield lambda df: _materialize_step(df, f"{temp_dir}/step-{next(step_ids)}")


@contextmanager
def relay(spark: SparkSession) -> Iterator[Store]:
    """Like `scratch`, for steps that read only the previous step, which is deleted once the next is fully written."""
    paths = []
    with files.temporary_folder(spark, runtime.get_shared_dir(spark)) as temp_dir:

        def store(df: DataFrame) -> DataFrame:
            paths.append(files.reserve_path(spark, f"{temp_dir}/step-{len(paths)}"))
            materialized = _materialize_step(df, paths[-1])
            if len(paths) > 1:
                files.remove_if_own(spark, paths[-2])
            return materialized

        yield store


def _materialize_step(df: DataFrame, path: str) -> DataFrame:
    with runtime.temporary_defaults(df.sparkSession, STEP_SETTINGS):
        df.write.options(**STEP_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


def look_up(
    df: DataFrame, lookup_df: DataFrame, on: str, row_key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a narrow, materialized lookup table, broadcasting it if small and salting hot keys otherwise."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), on, how)
    return join_lookup(df, lookup_df, on, row_key, how)


def split_by_join_candidacy(
    df: DataFrame, lookup_df: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `lookup_df` and rows that definitely do not, which can skip the join shuffle.

    The join keys of `lookup_df` are hashed into a broadcast single-hash Bloom filter of `SIEVE_WORDS` 64-bit words.
    The false positive rate grows with the number of keys.
    """
    key_hash = xxhash64(col(on).cast("bigint"))
    word_index = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    bit_index = pmod(key_hash, lit(64)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bloom_filter = broadcast(
        lookup_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (bit_get("_bits", bit_index) == 1)
    return df.join(bloom_filter, might_match, "left_semi"), df.join(
        bloom_filter, might_match, "left_anti"
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield mappings keyed by the column names in `schema`."""
    runtime.ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runtime.freeze_imports()
        runtime.retain_freed_memory()
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to row-aligned slices holding about `slice_bytes` of `column`, to bound its memory use."""
    return map_batches(
        df,
        lambda batches: map(func, slice_batches(batches, column, slice_bytes)),
        schema,
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that exceed `slice_bytes` of `column` by at most their last row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        boundaries = [
            *np.flatnonzero(run_start_mask(byte_offsets // slice_bytes)),
            len(batch),
        ]
        for start, stop in itertools.pairwise(boundaries):
            yield batch.slice(start, stop - start)


def choose_task_count(spark: SparkSession, n_items: float, most_per_task: int) -> int:
    """Return a task count that gives each task at most `most_per_task` items.

    More tasks are used to fill the cluster, as long as each still gets about 1% of that limit.
    """
    max_useful_tasks = math.ceil(n_items / max(most_per_task / 100, 1))
    return max(
        1,
        math.ceil(n_items / most_per_task),
        min(runtime.task_count(spark), max_useful_tasks),
    )


def choose_iterative_task_count(
    spark: SparkSession, n_items: float, most_per_task: int
) -> int:
    """Like `choose_task_count`, for iterative steps: exceed the core count only if `most_per_task` requires it.

    Starting a Python task takes about as long as processing a few hundred thousand numbers.
    """
    max_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_items / most_per_task)
    )
    return min(max_tasks, choose_task_count(spark, n_items, most_per_task))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to give every core a split. Larger inputs are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if runtime.estimate_size_bytes(df) < n_cores * SPREAD_BYTES_PER_CORE
        else df
    )


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` and `text`, cast to their standard types, plus any `extra_cols`."""
    return docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *extra_cols
    )


def nest_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each row in a `row` struct alongside `columns`, so that internal columns cannot clash with the caller's."""
    return df.select(struct("*").alias("row"), *columns)


def unnest_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the struct built by `nest_rows` and append `result_cols`, which replace columns of the same name."""
    replaced = {name.lower() for name in result_cols}
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *result_cols)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping one row whose text sorts last. All rows with a null id are kept.

    If there are no duplicates, only the ids are read and shuffled.
    """
    has_id = col("doc_id").isNotNull()
    if docs.where(has_id).groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    max_row = max_by("row", struct("row.text", to_json("row"))).alias("row")
    deduplicated = (
        nest_rows(docs.where(has_id), "doc_id").groupBy("doc_id").agg(max_row)
    )
    return unnest_rows(deduplicated).union(docs.where(~has_id))


def sample_rows(df: DataFrame, max_rows: int, key: str, seed: int) -> DataFrame:
    """Return a seeded sample of at most `max_rows` rows, with the same contents and order on any cluster."""
    random_value = RandomDraws(seed, key).uniform("sample")
    # Pre-filter so that each partition does not send its own `max_rows` rows. Rows with the same key share a random
    # value, so the fraction is based on the distinct key count, with a margin for sampling and estimation error.
    n_keys = df.agg(approx_count_distinct(key)).first()[0]
    fraction = (1.5 * max_rows + 8 * math.sqrt(max_rows)) / max(n_keys, 1)
    return df.where(random_value < fraction).orderBy(random_value).limit(max_rows)
