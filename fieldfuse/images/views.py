"""Deterministic image transforms for storage, evaluation and normalisation."""

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from fieldfuse.images import pixels, steps
from fieldfuse.images.chains import ImageChain
from fieldfuse.images.steps import IMAGE_SIZE
from fieldfuse.images.table import PIXELS, TENSOR, OutputSpec, Transform, map_images

# Placeholder written to the serialised settings for a transform that is not an `ImageChain`.
UNSAVED_TRANSFORM_MARKER = "code"


@dataclass(frozen=True)
class ImageSettings:
    """Preprocessing settings for converting an image to a backbone's input tensor.

    `training_transform` and `evaluation_transform` override the built-in chains and must return the final tensor. The
    row passed to them includes the centre crop parameters and, in training, the random augmentation parameters. Pass
    a transform as an `ImageChain` to have it saved with the model.

    `preparation` is the chain that produced the dataset's images from raw photos. It is also applied to request photos.
    """

    size: int = IMAGE_SIZE
    short_side: int = steps.SHORT_SIDE
    means: Sequence[float] = steps.CHANNEL_MEANS
    deviations: Sequence[float] = steps.CHANNEL_STDS
    training_transform: Transform | None = None
    evaluation_transform: Transform | None = None
    preparation: ImageChain | None = None

    @classmethod
    def parse(
        cls, config: Mapping, evaluation_transform: Transform | None = None
    ) -> "ImageSettings":
        """Parse full or partial `describe` output. An evaluation transform that was not saved must be passed again."""
        settings = dict(config)
        for name in ("training_transform", "evaluation_transform", "preparation"):
            if settings.get(name) == UNSAVED_TRANSFORM_MARKER:
                settings[name] = (
                    evaluation_transform
                    if name == "evaluation_transform"
                    else _raise_unsaved_transform
                )
                if settings[name] is None:
                    raise ValueError(
                        "the model needs the evaluation transform that it was trained with"
                    )
            elif settings.get(name) is not None:
                settings[name] = ImageChain.parse(settings[name])
        return cls(**settings)

    def describe(self) -> dict:
        """Return all settings as a JSON-serialisable dict."""
        return {
            name: (
                value.describe()
                if isinstance(value, ImageChain)
                else UNSAVED_TRANSFORM_MARKER if callable(value) else value
            )
            for name, value in vars(self).items()
        }

    def normalize(self, image: np.ndarray) -> np.ndarray:
        return pixels.normalize(image, self.means, self.deviations)

    def center_crop(self, image: np.ndarray, row: Mapping) -> np.ndarray:
        return steps.center_crop(image, row, self.size, self.short_side)

    def evaluation_view(self, image: np.ndarray, row: Mapping) -> np.ndarray:
        if self.evaluation_transform:
            crop_params = steps.center_window(image, self.size, self.short_side)
            return self.evaluation_transform(image, {**row, **crop_params}).astype(
                np.float32, copy=False
            )
        return self.normalize(self.center_crop(image, row))

    def photo_view(self, image: np.ndarray, row: Mapping) -> np.ndarray:
        """Apply `preparation`, if set, and then the evaluation transform to a raw photo."""
        if self.preparation:
            image = self.preparation(image, row)
        return self.evaluation_view(
            image, {**row, "height": image.shape[1], "width": image.shape[2]}
        )


def _raise_unsaved_transform(image: np.ndarray, row: Mapping) -> np.ndarray:
    raise ValueError("the training transform was code, which is not saved with a model")


DEFAULT_IMAGE_SETTINGS = ImageSettings()


def resize_images(
    images: DataFrame, size: int = IMAGE_SIZE, output: OutputSpec = PIXELS
) -> DataFrame:
    """Resize to a square with a Lanczos filter, ignoring the aspect ratio."""
    return map_images(images, functools.partial(steps.resize, size=size), output)


def normalize_images(
    images: DataFrame,
    settings: ImageSettings = DEFAULT_IMAGE_SETTINGS,
    output: OutputSpec = TENSOR,
) -> DataFrame:
    """Convert to channel-first floats, standardised per channel."""
    return map_images(images, lambda image, row: settings.normalize(image), output)


def center_crop_images(
    images: DataFrame,
    settings: ImageSettings = DEFAULT_IMAGE_SETTINGS,
    output: OutputSpec = PIXELS,
) -> DataFrame:
    """Resize the short side with bilinear interpolation, then take a square centre crop."""
    return map_images(
        with_center_crop_params(images, settings), settings.center_crop, output
    )


def apply_evaluation_transforms(
    images: DataFrame,
    settings: ImageSettings = DEFAULT_IMAGE_SETTINGS,
    output: OutputSpec = TENSOR,
) -> DataFrame:
    """Preprocess images for validation, testing and prediction. By default, centre-crop and normalise them."""
    return map_images(
        with_center_crop_params(images, settings), settings.evaluation_view, output
    )


def with_center_crop_params(images: DataFrame, settings: ImageSettings) -> DataFrame:
    """Add `resized_height`, `resized_width`, and the centre crop offsets `crop_top` and `crop_left`."""
    height_expr, width_expr = (
        f"{settings.short_side}L * {side} div least(height, width)"
        for side in ("height", "width")
    )
    return images.selectExpr(
        "*",
        f"int({height_expr}) AS resized_height",
        f"int({width_expr}) AS resized_width",
        f"int(rint(({height_expr} - {settings.size}) / 2)) AS crop_top",
        f"int(rint(({width_expr} - {settings.size}) / 2)) AS crop_left",
    )
