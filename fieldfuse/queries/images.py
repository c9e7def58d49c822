"""Queries that apply a transform to every valid image.

The operators return pixels or tensors by default. Queries with 224 x 224 outputs request per-image
summary statistics instead.
"""

from pyspark.sql import DataFrame, SparkSession

from fieldfuse.images import augmentation, steps, views
from fieldfuse.images.augmentation import image_draws
from fieldfuse.images.table import (
    CHANNEL_MEAN_COLUMNS,
    STATISTICS,
    Transform,
    map_images,
)
from fieldfuse.inputs import Inputs

SIZE_COLUMNS = ("height", "width")
BOX_COLUMNS = ("box_top", "box_left", "box_height", "box_width")
FLIP_COLUMNS = ("flip_h", "flip_v")
COLOUR_JITTER_COLUMNS = ("brightness", "contrast", "saturation", "hue", "step_order")


def image_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each image to 224 x 224 with Lanczos resampling."""
    resized = views.resize_images(
        Inputs(spark, data_dir).whole_images(), output=STATISTICS
    )
    return resized.select(
        "image_path", *SIZE_COLUMNS, *CHANNEL_MEAN_COLUMNS, "corner", "edge"
    )


def image_center_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize each image so its shorter side is 256, then center-crop it to 224 x 224."""
    cropped = views.center_crop_images(
        Inputs(spark, data_dir).whole_images(), output=STATISTICS
    )
    crop_columns = "resized_height", "resized_width", "crop_top", "crop_left"
    return cropped.select(
        "image_path", *crop_columns, *CHANNEL_MEAN_COLUMNS, "corner", "edge"
    )


def image_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each image to a normalized, channel-first float tensor."""
    return views.normalize_images(Inputs(spark, data_dir).whole_images())


def image_random_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a random crop covering 70 to 100% of each image and resize it to 224 x 224."""
    cropped = augmentation.random_crop_images(
        Inputs(spark, data_dir).whole_images(), image_draws(), output=STATISTICS
    )
    return cropped.select("image_path", *BOX_COLUMNS, *CHANNEL_MEAN_COLUMNS, "corner")


def image_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply random horizontal and vertical flips to each image."""
    flipped = augmentation.flip_images(
        Inputs(spark, data_dir).whole_images(), image_draws()
    )
    return flipped.select("image_path", *SIZE_COLUMNS, *FLIP_COLUMNS, "pixels")


def image_color_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly jitter the brightness, contrast, saturation and hue of each image."""
    jittered = augmentation.jitter_images(
        Inputs(spark, data_dir).whole_images(), image_draws()
    )
    return jittered.select(
        "image_path", *SIZE_COLUMNS, *COLOUR_JITTER_COLUMNS, "pixels"
    )


def image_rotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate each image by a random angle of up to 20 degrees."""
    rotated = augmentation.rotate_images(
        Inputs(spark, data_dir).whole_images(), image_draws()
    )
    return rotated.select("image_path", *SIZE_COLUMNS, "angle", "pixels")


def augment_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment each image for the first training epoch and include the sampled parameters in the result."""
    augmented = augmentation.augment_images(
        Inputs(spark, data_dir).whole_images(), image_draws(), output=STATISTICS
    )
    return augmented.select(
        "image_path",
        *BOX_COLUMNS,
        *FLIP_COLUMNS,
        *COLOUR_JITTER_COLUMNS,
        "angle",
        "n_values",
        *CHANNEL_MEAN_COLUMNS,
        "corner"
    )


def custom_image_transform(
    spark: SparkSession, data_dir: str, transform: Transform = steps.stretch_contrast
) -> DataFrame:
    """Apply a user-supplied `transform` to each image instead of the built-in transforms."""
    return map_images(Inputs(spark, data_dir).whole_images(), transform)
