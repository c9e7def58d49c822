"""Built-in steps for image chains. Random steps read their sampled parameters from the image's row."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np

from fieldfuse.images import pixels

IMAGE_SIZE = 224
SHORT_SIDE = 256

# ImageNet channel statistics, as expected by pretrained backbones.
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_STDS = (0.229, 0.224, 0.225)


def image_step(function: Callable) -> Callable:
    """Mark a module-level function as a chain step. It must take an image, its row and JSON-serializable parameters."""
    function.is_image_step = True
    return function


def center_window(image: np.ndarray, size: int, short_side: int) -> dict[str, int]:
    """Return the dimensions and centre crop offsets after resizing the shorter side to `short_side`."""
    height, width = (
        short_side * side // min(image.shape[1:]) for side in image.shape[1:]
    )
    top = round((height - size) / 2)
    left = round((width - size) / 2)
    return {
        "resized_height": height,
        "resized_width": width,
        "crop_top": top,
        "crop_left": left,
    }


@image_step
def resize(
    image: np.ndarray, row: Mapping, size: int = IMAGE_SIZE, method: str = "lanczos"
) -> np.ndarray:
    """Resize to a square, ignoring the aspect ratio."""
    return pixels.resize(image, size, size, method)


@image_step
def center_crop(
    image: np.ndarray,
    row: Mapping,
    size: int = IMAGE_SIZE,
    short_side: int = SHORT_SIDE,
) -> np.ndarray:
    height, width, top, left = center_window(image, size, short_side).values()
    return pixels.resize(
        image, height, width, "bilinear", keep=pixels.Box(top, left, size, size)
    )


@image_step
def stretch_contrast(
    image: np.ndarray, row: Mapping, low: int = 0, high: int = 255
) -> np.ndarray:
    """Min-max scale all channels jointly to the range `low` to `high`. A constant image is returned unchanged."""
    min_value = image.min()
    value_range = np.ptp(image)
    return (
        np.rint((image - min_value) * ((high - low) / value_range) + low).astype(
            np.uint8
        )
        if value_range
        else image
    )


@image_step
def normalize(
    image: np.ndarray,
    row: Mapping,
    means: Sequence[float] = CHANNEL_MEANS,
    deviations: Sequence[float] = CHANNEL_STDS,
) -> np.ndarray:
    return pixels.normalize(image, means, deviations)


@image_step
def random_crop(image: np.ndarray, row: Mapping, size: int = IMAGE_SIZE) -> np.ndarray:
    box = pixels.Box(
        row["box_top"], row["box_left"], row["box_height"], row["box_width"]
    )
    return pixels.resize(pixels.crop(image, box), size, size, "bilinear")


@image_step
def flip(image: np.ndarray, row: Mapping) -> np.ndarray:
    return pixels.flip(image, row["flip_h"], row["flip_v"])


@image_step
def color_jitter(image: np.ndarray, row: Mapping) -> np.ndarray:
    jitter_params = {
        name: row[name] for name in ("brightness", "contrast", "saturation", "hue")
    }
    return pixels.adjust_colours(image, row["step_order"], **jitter_params)


@image_step
def rotate(image: np.ndarray, row: Mapping) -> np.ndarray:
    return pixels.rotate(image, row["angle"])
