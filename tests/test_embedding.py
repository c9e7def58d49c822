"""Tests that embedding tasks have bounded size and features are independent of partitioning and batching."""

import itertools
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr, input_file_name, regexp_extract

from fieldfuse import runtime
from fieldfuse.images import pixels
from fieldfuse.images.table import OutputSpec, map_images
from fieldfuse.models import backbone
from fieldfuse.sources.tables import SCHEMAS, write_table
from tests import brute_force
from tests.helpers import (
    collect_by_key,
    image_row,
    noise_image,
    get_executed_plan,
    measure_peak_memory,
)


@pytest.fixture
def network():
    kernel = np.random.default_rng(0).normal(size=4 * 3 * 8 * 8).astype(np.float32)
    return backbone.Backbone(
        "small", 4, patch=8, kernel=kernel, bias=np.zeros(4, np.float32)
    )


@pytest.fixture
def images(spark, tmp_path):
    """Twenty small images per core, each using its index as the image path."""
    rows = [
        image_row(str(seed), noise_image(8, 8, seed))
        for seed in range(20 * spark.sparkContext.defaultParallelism)
    ]
    return write_table(
        runtime.create_local_df(spark, rows, SCHEMAS["sample_images"]),
        str(tmp_path / "images"),
    )


def count_write_tasks(df):
    return (
        df.select(regexp_extract(input_file_name(), r"part-(\d+)", 1))
        .distinct()
        .count()
    )


def test_repartition_skips_shuffle_when_input_has_enough_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    ten_tasks_per_core = spark.range(10 * cores * runtime.SPREAD_BYTES_PER_CORE // 8)
    assert "Exchange" not in get_executed_plan(
        runtime.repartition_if_small(ten_tasks_per_core, "id", least_tasks=9 * cores)
    )
    assert "Exchange" in get_executed_plan(
        runtime.repartition_if_small(ten_tasks_per_core, "id", least_tasks=11 * cores)
    )
    assert (
        runtime.repartition_if_small(
            spark.range(99), "id", least_tasks=cores + 1
        ).rdd.getNumPartitions()
        == 2 * cores
    )


def test_transformed_images_are_buffered_in_bounded_batches(images):
    n_calls = [0]

    def count_calls(image, row):
        n_calls[0] += 1
        return image

    output = OutputSpec(
        "n_made int",
        lambda image: tuple(n_calls),
        group_bytes=3 * noise_image(8, 8).nbytes,
    )
    assert [
        row.n_made for row in map_images(images.limit(7), count_calls, output).collect()
    ] == [3, 3, 3, 6, 6, 6, 7]


def test_batching_preserves_null_images_and_allows_buffer_reuse(spark, images, network):
    buffer = np.empty((3, 8, 8), np.float32)

    def halve_pixels(image, row):
        return np.multiply(image, 0.5, out=buffer)

    with_nulls_df = images.withColumn(
        "pixels", expr("if(int(image_path) % 3 > 0, pixels, null)")
    )
    output = backbone.features_output(spark, features=network)
    unbatched, *batched = (
        collect_by_key(
            "image_path",
            map_images(with_nulls_df, halve_pixels, replace(output, group_bytes=size)),
        )
        for size in (0, 4 * buffer.nbytes, output.group_bytes)
    )
    assert batched == [unbatched, unbatched]
    assert all(
        (row.features is None) == (int(path) % 3 == 0)
        for path, row in unbatched.items()
    )


def test_hue_shift_matches_reference_with_bounded_memory():
    image = np.uint8(list(itertools.product((0, 1, 90, 254, 255), repeat=3))).reshape(
        5, 25, 3
    )
    for hue_shift in (-1.3, -0.5, -0.05, 0, 0.02, 1 / 3, 0.5):
        shifted = pixels.adjust_colours(
            image.transpose(2, 0, 1), "h", 1, 1, 1, hue_shift
        ).transpose(1, 2, 0)
        assert (
            np.abs(
                shifted
                - brute_force.jitter(image, {"step_order": "h", "hue": hue_shift})
            ).max()
            <= 1
        )

    view = noise_image(224, 224).transpose(2, 0, 1)
    _, peak = measure_peak_memory(
        lambda: pixels.adjust_colours(view, "h", 1, 1, 1, 0.05)
    )
    assert peak < 2.5 * view.astype(np.float32).nbytes
