"""Test helpers for reading tables without Spark, generating image files and comparing results."""

import math
import struct
import tracemalloc
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fieldfuse.sources.tables import SCHEMAS

# PNG colour types.
GREY = 0
RGB = 2
PALETTE = 3
GREY_ALPHA = 4
RGBA = 6

# An Arrow memory pool must outlive the buffers it allocated.
_tracking_memory_pools = []


def load(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_by_key(key, df):
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def row_to_image(row):
    """Return the row's pixels as an array of shape (height, width, 3)."""
    return np.frombuffer(row["pixels"], np.uint8).reshape(
        row["height"], row["width"], 3
    )


def whole_images(data_dir):
    return {
        row["image_path"]: row_to_image(row)
        for row in load(data_dir, "sample_images")
        if min(row["height"], row["width"]) > 0
        and len(row["pixels"] or b"") == 3 * row["height"] * row["width"]
    }


def noise_image(height, width, seed=0, channels=3):
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def image_row(path, image):
    return {
        "image_path": path,
        "height": image.shape[0],
        "width": image.shape[1],
        "pixels": image.tobytes(),
    }


def png(pixels, colour_type=RGB, palette=None):
    header = struct.pack(
        ">IIBBBBB",
        pixels.shape[1],
        pixels.shape[0],
        8 * pixels.itemsize,
        colour_type,
        0,
        0,
        0,
    )
    return build_png(
        header,
        zlib.compress(b"".join(b"\0" + row.tobytes() for row in pixels)),
        palette,
    )


def build_png(header, compressed_rows, palette=None):
    def build_chunk(chunk_type, data):
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            build_chunk(b"IHDR", header),
            b"" if palette is None else build_chunk(b"PLTE", palette.tobytes()),
            build_chunk(b"IDAT", compressed_rows),
            build_chunk(b"IEND", b""),
        ]
    )


def convert_png(spark, png_bytes, format_name):
    """Re-encode a PNG as `format_name` using Java ImageIO."""
    java_io = spark._jvm.java.io
    image_io = spark._jvm.javax.imageio.ImageIO
    buffer = java_io.ByteArrayOutputStream()
    assert image_io.write(
        image_io.read(java_io.ByteArrayInputStream(png_bytes)), format_name, buffer
    )
    return bytes(buffer.toByteArray())


def spoof_jpeg_size(jpeg, side):
    """Simulate corruption by overwriting the JPEG header's dimensions with `side` x `side`."""
    size_offset = jpeg.index(b"\xff\xc0") + 5
    return jpeg[:size_offset] + struct.pack(">HH", side, side) + jpeg[size_offset + 4 :]


def write_files(root, contents):
    for name, content in contents.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(root)


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    def sort_key(row):
        return repr([value for value in row if not isinstance(value, (float, list))])

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    assert len(actual) == len(expected)
    for found, wanted in zip(actual, expected):
        assert _is_close(found, wanted), f"{found} != {wanted}"


def _is_close(found, wanted):
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_peak_memory(func):
    """Call `func` and return its result and its peak memory usage across Python, NumPy and Arrow."""
    original_pool = pa.default_memory_pool()
    _tracking_memory_pools.append(pa.proxy_memory_pool(original_pool))
    pa.set_memory_pool(_tracking_memory_pools[-1])
    tracemalloc.start()
    try:
        return (
            func(),
            tracemalloc.get_traced_memory()[1]
            + _tracking_memory_pools[-1].max_memory(),
        )
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(original_pool)
