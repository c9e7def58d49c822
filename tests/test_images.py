import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fieldfuse.images import augmentation, views
from fieldfuse.images.augmentation import image_draws
from fieldfuse.images.table import map_images
from fieldfuse.inputs import Inputs
from fieldfuse.queries import images as queries
from tests import brute_force
from tests.helpers import collect_by_key, row_to_image, whole_images

EDGE_CASE_IMAGES = ("dot", "row", "column", "exact", "large", "plain", "black")


@pytest.fixture(scope="module")
def originals(odd_dir):
    return whole_images(odd_dir)


@pytest.fixture
def images(spark, odd_dir):
    return Inputs(spark, odd_dir).whole_images()


@pytest.fixture
def results(spark, odd_dir, originals):
    """Return a query runner that checks exactly the valid images are returned and pairs each row with its original."""

    def run(query):
        rows = collect_by_key("image_path", query(spark, odd_dir))
        assert rows.keys() == originals.keys()
        return [(row, originals[path]) for path, row in rows.items()]

    return run


def assert_statistics(row, expected, tolerance=0.02):
    for name, value in brute_force.statistics(expected).items():
        assert row[name] == pytest.approx(value, abs=tolerance), (row.image_path, name)
    if "edge" in row:
        assert row.edge == pytest.approx(
            np.sqrt(np.mean(np.diff(expected, axis=1) ** 2)), rel=0.005
        )


def crop_and_resize(image, row):
    return brute_force.resize(
        image[row.box_top :, row.box_left :][: row.box_height, : row.box_width],
        224,
        224,
    )


def apply_flips(image, row):
    return np.flip(
        image,
        [axis for axis, flipped in enumerate((row.flip_v, row.flip_h)) if flipped],
    )


def test_resize(results, images, originals):
    resized = collect_by_key("image_path", views.resize_images(images))
    for row, original in results(queries.image_resize):
        expected = brute_force.resize(original, 224, 224, lanczos=True)
        assert np.abs(row_to_image(resized[row.image_path]) - expected).max() <= 1
        assert_statistics(row, expected)
    assert np.array_equal(row_to_image(resized["exact"]), originals["exact"])
    assert (row_to_image(resized["plain"]) == originals["plain"][0, 0]).all()


def test_center_crop(results, images):
    cropped = collect_by_key("image_path", views.center_crop_images(images))
    for row, original in results(queries.image_center_crop):
        window, expected = brute_force.center_crop(original)
        assert row[1:5] == window
        assert np.abs(row_to_image(cropped[row.image_path]) - expected).max() <= 1
        assert_statistics(row, expected)


def test_normalize(results):
    for row, original in results(queries.image_normalize):
        assert np.allclose(
            row.tensor,
            brute_force.normalize(original).transpose(2, 0, 1).ravel(),
            1e-7,
            atol=0,
        )


def test_flip(results):
    for row, original in results(queries.image_flip):
        assert np.array_equal(row_to_image(row), apply_flips(original, row))


def test_color_jitter(results):
    for row, original in results(queries.image_color_jitter):
        assert np.abs(row_to_image(row) - brute_force.jitter(original, row)).max() <= 1


def test_rotate(results):
    for row, original in results(queries.image_rotate):
        assert np.array_equal(
            row_to_image(row), brute_force.rotate(original, row.angle)
        )


def test_random_crop(results):
    boxes = {}
    for row, original in results(queries.image_random_crop):
        height, width, _ = original.shape
        assert (
            0 <= row.box_top <= height - row.box_height
            and 0 <= row.box_left <= width - row.box_width
        )
        assert_statistics(row, crop_and_resize(original, row))
        boxes[row.image_path] = row[1:5]
    assert boxes["row"] == (0, 44, 1, 1) and boxes["column"] == (36, 0, 3, 2)


def test_full_augmentation_pipeline(results):
    for row, original in results(queries.augment_images):
        assert row.n_values == 150528
        if row.image_path in EDGE_CASE_IMAGES:
            view = brute_force.rotate(
                brute_force.jitter(
                    apply_flips(crop_and_resize(original, row), row), row
                ),
                row.angle,
            )
            assert_statistics(row, brute_force.normalize(view), tolerance=0.002)


def test_augmentation_params_cover_their_ranges_and_are_uncorrelated(spark):
    sizes_df = spark.range(4000).select(
        col("id").alias("image_path"),
        *(lit(900).alias(s) for s in queries.SIZE_COLUMNS)
    )
    params = augmentation.with_augmentation_params(sizes_df, image_draws()).toPandas()
    for name, (low, high) in {**augmentation.COLOUR_RANGES, "angle": (-20, 20)}.items():
        assert np.sort((params[name] - low) / (high - low)) == pytest.approx(
            np.linspace(0, 1, 4000), abs=0.035
        )
    assert params[["flip_h", "flip_v"]].mean().between(0.47, 0.53).all()
    assert (
        params.step_order.nunique() == 24
        and params.step_order.value_counts().between(115, 220).all()
    )
    assert (params.box_height * params.box_width / 900**2).between(0.698, 1).all()
    assert (params.box_width / params.box_height).between(0.748, 1.336).all()
    independent = params[
        [
            "brightness",
            "contrast",
            "saturation",
            "hue",
            "angle",
            "flip_h",
            "flip_v",
            "box_top",
        ]
    ]
    assert np.abs(independent.corr() - np.eye(8)).max(axis=None) < 0.06


def test_augmentation_depends_on_seed_and_epoch_but_not_partitioning(images):
    def collect_rotated(df, **kwargs):
        return collect_by_key(
            "image_path", augmentation.rotate_images(df, image_draws(**kwargs))
        )

    assert collect_rotated(images.repartition(3)) == collect_rotated(images)
    assert (
        collect_rotated(images, epoch=2)
        != collect_rotated(images)
        != collect_rotated(images, seed=7)
    )


def test_custom_transform_receives_row_and_can_change_image_size(
    results, images, originals
):
    cropped_df = map_images(
        images.withColumn("rows", lit(1)),
        lambda image, row: 255 - image[:, : row["rows"]],
    )
    for path, row in collect_by_key("image_path", cropped_df).items():
        assert np.array_equal(row_to_image(row), 255 - originals[path][:1])
    for row, original in results(queries.custom_image_transform):
        assert np.ptp(row_to_image(row)) == (255 if np.ptp(original) else 0)
    with pytest.raises(Exception, match="pixels must be bytes"):
        map_images(images, lambda image, row: image / 2).collect()
