"""Random image augmentations for training.

Spark samples the parameters as ordinary columns from a seed, the row key and the epoch. The pixel operations are then
deterministic, so an augmented image can be audited from its row and is reproducible across task retries.
"""

import itertools
import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    format_string,
    get,
    least,
    lit,
    pmod,
    rint,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from fieldfuse.functions.draws import DEFAULT_SEED, RandomDraws
from fieldfuse.images import steps
from fieldfuse.images.steps import IMAGE_SIZE
from fieldfuse.images.table import PIXELS, TENSOR, OutputSpec, map_images
from fieldfuse.images.views import (
    DEFAULT_IMAGE_SETTINGS,
    ImageSettings,
    with_center_crop_params,
)

# Augmentation parameter ranges.
CROP_AREA = (0.7, 1.0)
CROP_MAX_ASPECT = 4 / 3
CROP_ATTEMPTS = 10
COLOUR_RANGES = {
    "brightness": (0.7, 1.3),
    "contrast": (0.7, 1.3),
    "saturation": (0.8, 1.2),
    "hue": (-0.05, 0.05),
}
MAX_ROTATION_DEGREES = 20.0

# Sentinel `epoch` that selects the evaluation transform in tables with multiple views of an image.
EVALUATION_EPOCH = 0


def image_draws(
    key: str = "image_path", epoch: Column | int = 1, seed: int = DEFAULT_SEED
) -> RandomDraws:
    return RandomDraws(seed, key, lit(epoch).cast("int"))


def random_crop_images(
    images: DataFrame,
    rng: RandomDraws,
    size: int = IMAGE_SIZE,
    output: OutputSpec = PIXELS,
) -> DataFrame:
    """Crop a random box (`box_top`, `box_left`, `box_height`, `box_width`) and resize it to a square."""
    return map_images(
        _with_crop_box(images, rng),
        lambda image, row: steps.random_crop(image, row, size),
        output,
    )


def flip_images(
    images: DataFrame, rng: RandomDraws, output: OutputSpec = PIXELS
) -> DataFrame:
    """Flip horizontally (`flip_h`) and vertically (`flip_v`), each with probability 0.5."""
    return map_images(images.withColumns(_sample_flips(rng)), steps.flip, output)


def jitter_images(
    images: DataFrame, rng: RandomDraws, output: OutputSpec = PIXELS
) -> DataFrame:
    """Jitter `brightness`, `contrast`, `saturation` and `hue`, in the order of their initials in `step_order`."""
    return map_images(
        images.withColumns(_sample_colour_jitter(rng)), steps.color_jitter, output
    )


def rotate_images(
    images: DataFrame, rng: RandomDraws, output: OutputSpec = PIXELS
) -> DataFrame:
    """Rotate each image by a random `angle`."""
    return map_images(
        images.withColumns(_sample_rotation_angle(rng)), steps.rotate, output
    )


def augment_images(
    images: DataFrame,
    rng: RandomDraws,
    settings: ImageSettings = DEFAULT_IMAGE_SETTINGS,
    output: OutputSpec = TENSOR,
) -> DataFrame:
    """Apply the training transform: crop, flips, colour jitter, rotation and normalisation, in that order."""
    return map_images(
        with_augmentation_params(images, rng),
        lambda image, row: apply_augmentations(image, row, settings),
        output,
    )


def transform_images_by_epoch(
    images: DataFrame,
    key: str,
    seed: int = DEFAULT_SEED,
    settings: ImageSettings = DEFAULT_IMAGE_SETTINGS,
    output: OutputSpec = TENSOR,
) -> DataFrame:
    """Augment each image for its `epoch`, or apply the evaluation transform if `epoch` is `EVALUATION_EPOCH`."""

    def transform_image(image: np.ndarray, row: Mapping) -> np.ndarray:
        if row["epoch"] == EVALUATION_EPOCH:
            return settings.evaluation_view(image, row)
        return apply_augmentations(image, row, settings)

    images_with_params = with_augmentation_params(
        images, image_draws(key, col("epoch"), seed)
    )
    return map_images(
        with_center_crop_params(images_with_params, settings), transform_image, output
    )


def with_augmentation_params(images: DataFrame, rng: RandomDraws) -> DataFrame:
    """Add the parameter columns that `apply_augmentations` reads."""
    return _with_crop_box(images, rng).withColumns(
        _sample_flips(rng) | _sample_colour_jitter(rng) | _sample_rotation_angle(rng)
    )


def apply_augmentations(
    image: np.ndarray, row: Mapping, settings: ImageSettings
) -> np.ndarray:
    if settings.training_transform:
        return settings.training_transform(image, row).astype(np.float32, copy=False)
    image = steps.random_crop(image, row, settings.size)
    for augment in (steps.flip, steps.color_jitter, steps.rotate):
        image = augment(image, row)
    return settings.normalize(image)


def _with_crop_box(images: DataFrame, rng: RandomDraws) -> DataFrame:
    """Add a randomly placed crop box of the first sampled size that fits, or else the largest allowed centre crop."""
    height, width = col("height"), col("width")

    def sample_crop_size(attempt: Column) -> Column:
        area = (
            rng.uniform(format_string("crop.area.%d", attempt), *CROP_AREA)
            * height
            * width
        )
        aspect = exp(
            rng.uniform(format_string("crop.aspect.%d", attempt), -1, 1)
            * math.log(CROP_MAX_ASPECT)
        )
        return struct(
            rint(sqrt(area / aspect)).alias("height"),
            rint(sqrt(area * aspect)).alias("width"),
        )

    def fits_in_image(size: Column) -> Column:
        return size["height"].between(1, height) & size["width"].between(1, width)

    candidate_sizes = transform(sequence(lit(1), lit(CROP_ATTEMPTS)), sample_crop_size)
    crop_size = col("_size")
    box_height = coalesce(
        crop_size["height"], least(height, rint(width * CROP_MAX_ASPECT))
    ).cast("int")
    box_width = coalesce(
        crop_size["width"], least(width, rint(height * CROP_MAX_ASPECT))
    ).cast("int")

    def sample_offset(margin: Column, salt: str) -> Column:
        return floor(
            when(crop_size.isNull(), margin / 2).otherwise(
                rng.uniform(salt) * (margin + 1)
            )
        ).cast("int")

    box = {
        "box_top": sample_offset(height - box_height, "crop.top"),
        "box_left": sample_offset(width - box_width, "crop.left"),
        "box_height": box_height,
        "box_width": box_width,
    }
    return (
        images.withColumn("_size", get(F.filter(candidate_sizes, fits_in_image), 0))
        .withColumns(box)
        .drop("_size")
    )


def _sample_flips(rng: RandomDraws) -> dict[str, Column]:
    return {name: rng.uniform(name) < 0.5 for name in ("flip_h", "flip_v")}


def _sample_colour_jitter(rng: RandomDraws) -> dict[str, Column]:
    orders = [
        "".join(order)
        for order in itertools.permutations(name[0] for name in COLOUR_RANGES)
    ]
    step_order = get(lit(orders), pmod(rng.bits("step_order"), len(orders)).cast("int"))
    return {
        name: rng.uniform(name, *bounds) for name, bounds in COLOUR_RANGES.items()
    } | {"step_order": step_order}


def _sample_rotation_angle(rng: RandomDraws) -> dict[str, Column]:
    return {"angle": rng.uniform("angle", -MAX_ROTATION_DEGREES, MAX_ROTATION_DEGREES)}
