"""Convert array columns and tensor tables to and from NumPy without per-element Python overhead."""

import functools
import hashlib
from collections.abc import Callable, Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fieldfuse.runtime import collect_small_table, create_local_df, ship_package
from fieldfuse.sources.tables import SCHEMAS, read_committed_table, write_table

Tensors = dict[str, np.ndarray]

MAX_TENSORS = 1_000


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per vector. All vectors must have the same length."""
    lengths = pc.unique(vectors.value_lengths()).to_pylist()
    if len(lengths) != 1:
        raise ValueError(f"vectors must have one length, not {lengths}")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_column(values: np.ndarray | Mapping[str, np.ndarray]) -> pa.Array:
    """Convert a vector to a primitive Arrow array, a matrix to a list array, or a mapping of them to a struct array."""
    if isinstance(values, Mapping):
        return pa.StructArray.from_arrays(
            [to_column(field) for field in values.values()], list(values)
        )
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1) * values.shape[1], values.ravel()
    )


def matrix_udf(
    spark: SparkSession, func: Callable | Broadcast, return_type: str
) -> Callable[..., Column]:
    """Create a UDF that applies a broadcast NumPy matrix function to array columns, one Arrow batch at a time.

    Rows where any input array is null are skipped and return null.
    """
    ship_package(spark)
    func_bc = (
        func if isinstance(func, Broadcast) else spark.sparkContext.broadcast(func)
    )
    result_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        is_valid = functools.reduce(pc.and_, (column.is_valid() for column in columns))
        if not is_valid.true_count:
            return pa.nulls(len(is_valid), result_type)
        results = to_column(
            func_bc.value(*(to_matrix(column.filter(is_valid)) for column in columns))
        )
        mask = is_valid.to_numpy(zero_copy_only=False)
        return results.take(pa.array(mask.cumsum() - 1, mask=~mask))

    return arrow_udf(apply, return_type)


def read_tensors(df: DataFrame) -> Tensors:
    """Collect tensors from a DataFrame with `tensor`, `shape` and row-major `weights` columns."""
    table = collect_small_table(df, "the table of weights", MAX_TENSORS)
    return {
        name.as_py(): weights.values.to_numpy().reshape(shape.as_py())
        for name, shape, weights in zip(
            table["tensor"], table["shape"], table["weights"]
        )
    }


def save_tensors(spark: SparkSession, tensors: Tensors, path: str) -> None:
    records = (
        {"tensor": name, "shape": values.shape, "weights": values.ravel()}
        for name, values in tensors.items()
    )
    write_table(create_local_df(spark, records, SCHEMAS["model_weights"]), path)


def load_tensors(spark: SparkSession, path: str) -> Tensors:
    return read_tensors(read_committed_table(spark, path, "model_weights"))


def fingerprint(arrays: Iterable[ArrayLike]) -> str:
    """Compute a SHA-256 checksum used to verify that model artifacts come from the same save."""
    digest = hashlib.sha256()
    for values in arrays:
        digest.update(np.ascontiguousarray(values))
    return digest.hexdigest()
