"""Apply a per-image function to an image table.

The full transform chain and the extraction of features or statistics run in a single Arrow pass. A
224 x 224 tensor takes 600 kB, so only the requested output is serialized back to the JVM.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldfuse.runtime import retain_freed_memory, ship_package

# Takes an image of shape (3, height, width) and the other columns of its row; returns an array with the same layout.
Transform = Callable[[np.ndarray, Mapping[str, Any]], np.ndarray]

ROWS_PER_OUTPUT_BATCH = 64


@dataclass(frozen=True)
class OutputSpec:
    """Output columns for each transformed image: `extract` returns one value per column of `schema`.

    Transformed images are buffered up to `group_bytes` before `extract` is called. Model inference and transforms both
    run faster on consecutive images than when interleaved.
    """

    schema: str
    extract: Callable[[np.ndarray], tuple]
    group_bytes: int = 0


def _extract_pixels(image: np.ndarray) -> tuple:
    if image.dtype != np.uint8:
        raise TypeError(
            f"pixels must be bytes, not {image.dtype}; use the TENSOR output for floats"
        )
    return *image.shape[1:], np.stack(list(image), axis=-1).tobytes()


def _extract_tensor(image: np.ndarray) -> tuple:
    return *image.shape[1:], image.astype(np.float32, copy=False).ravel()


def _extract_statistics(image: np.ndarray) -> tuple:
    _, height, width = image.shape
    values = image.astype(np.float32, order="C")
    corner_mean = values[:, : (height + 1) // 2, : (width + 1) // 2].mean(
        dtype=np.float64
    )
    diffs = np.diff(values, axis=2).ravel()
    edge_rms = math.sqrt(diffs @ diffs / diffs.size) if diffs.size else None
    return (
        height,
        width,
        image.size,
        *values.mean(axis=(1, 2), dtype=np.float64),
        corner_mean,
        edge_rms,
    )


PIXELS = OutputSpec("height int, width int, pixels binary", _extract_pixels)
TENSOR = OutputSpec("height int, width int, tensor array<float>", _extract_tensor)
TENSOR_NORM = OutputSpec(
    "tensor_norm double", lambda image: (np.linalg.norm(image.astype(np.float64)),)
)

# Summary statistics for validating images in bulk. `corner` is the mean of the top-left quadrant, and `edge` is the
# root mean square difference between horizontally adjacent pixels.
CHANNEL_MEAN_COLUMNS = ("mean_r", "mean_g", "mean_b")
STATISTICS = OutputSpec(
    "height int, width int, n_values int, mean_r double, mean_g double, mean_b double, corner double, edge double",
    _extract_statistics,
)


def is_whole() -> Column:
    """Check that the image dimensions are positive and `pixels` has three bytes per pixel. Never returns null."""
    return expr(
        "(height > 0 AND width > 0 AND length(pixels) = 3D * height * width) <=> true"
    )


def iter_images(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray | None, dict[str, Any]]]:
    """Yield each row's image as a zero-copy, channel-first view, along with its other columns."""
    for pixels, row in zip(batch["pixels"], batch.drop_columns("pixels").to_pylist()):
        if pixels.is_valid:
            hwc_image = np.frombuffer(pixels.as_buffer(), np.uint8).reshape(
                row["height"], row["width"], 3
            )
            yield hwc_image.transpose(2, 0, 1), row
        else:
            yield None, row


def unchanged(image: np.ndarray, row: Mapping[str, Any]) -> np.ndarray:
    return image


def _iter_transformed_images(
    batch: pa.RecordBatch, transform: Transform, group_bytes: int
) -> Iterator[np.ndarray | None]:
    """Yield each row's transformed image, buffering up to `group_bytes` of results at a time."""
    buffer, n_bytes = [], 0
    for image, row in iter_images(batch):
        if image is None:
            buffer.append(None)
            continue
        result = transform(image, row)
        if group_bytes and (n_bytes := n_bytes + result.nbytes) < group_bytes:
            # Copy the result because a transform may reuse its output array.
            buffer.append(result.copy(order="K"))
        else:
            yield from (*buffer, result)
            buffer, n_bytes = [], 0
    yield from buffer


def map_images(
    images: DataFrame, transform: Transform = unchanged, output: OutputSpec = PIXELS
) -> DataFrame:
    """Replace `pixels` with the `output` of `transform`; other columns pass through.

    Images must be well-formed (see `is_whole`). Rows with null `pixels` produce null outputs.
    """
    ship_package(images.sparkSession)
    output_schema = StructType.fromDDL(output.schema)
    passthrough_fields = [
        field
        for field in images.schema
        if field.name not in ("pixels", *output_schema.names)
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(output_schema)

    def iter_output_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for image in _iter_transformed_images(batch, transform, output.group_bytes):
            yield (
                (None,) * len(arrow_schema) if image is None else output.extract(image)
            )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        retain_freed_memory()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_OUTPUT_BATCH):
                chunk = batch.slice(start, ROWS_PER_OUTPUT_BATCH)
                output_batch = chunk.select(passthrough_names)
                for field, values in zip(
                    arrow_schema, zip(*iter_output_rows(chunk)), strict=True
                ):
                    output_batch = output_batch.append_column(
                        field, pa.array(values, field.type)
                    )
                yield output_batch

    return images.mapInArrow(
        process_batches, StructType([*passthrough_fields, *output_schema])
    )
