"""Naive reference implementations of the image and model computations that share no code with the library."""

import colorsys
import math

import numpy as np

from tests.helpers import load


def resize(image, height, width, lanczos=False):
    def kernel_weight(distance):
        if not lanczos:
            return max(0.0, 1 - distance)
        x = math.pi * distance
        return (
            1.0 if x == 0 else 3 * math.sin(x) * math.sin(x / 3) / x**2 * (distance < 3)
        )

    def resample_rows(values, size):
        step, rows = len(values) / size, []
        for target in range(size):
            center, filter_scale = (target + 0.5) * step, max(step, 1)
            window = range(
                max(0, int(center - 4 * filter_scale)),
                min(len(values), int(center + 4 * filter_scale)),
            )
            weights = [
                kernel_weight(abs(source + 0.5 - center) / filter_scale)
                for source in window
            ]
            rows.append(
                np.tensordot(weights, values[window.start : window.stop], 1)
                / sum(weights)
            )
        return np.array(rows)

    resized = resample_rows(
        resample_rows(image.astype(float), height).swapaxes(0, 1), width
    ).swapaxes(0, 1)
    return np.floor(resized + 0.5).clip(0, 255)


def center_crop(image):
    height, width = (256 * side // min(image.shape[:2]) for side in image.shape[:2])
    top = round((height - 224) / 2)
    left = round((width - 224) / 2)
    return (height, width, top, left), resize(image, height, width)[
        top : top + 224, left : left + 224
    ]


def normalize(image):
    return (image / 255 - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225]


def jitter(image, params):
    values = image.astype(float)
    for step in params["step_order"]:
        grey = (values @ [0.299, 0.587, 0.114])[..., None]
        if step == "h":
            hsv_pixels = (
                colorsys.rgb_to_hsv(*pixel) for pixel in values.reshape(-1, 3).tolist()
            )
            hue_shifted = [
                colorsys.hsv_to_rgb((h + params["hue"]) % 1, s, v)
                for h, s, v in hsv_pixels
            ]
            values = np.reshape(hue_shifted, values.shape)
        else:
            name, baseline = {
                "b": ("brightness", 0),
                "c": ("contrast", grey.mean()),
                "s": ("saturation", grey),
            }[step]
            values = (params[name] * values + (1 - params[name]) * baseline).clip(
                0, 255
            )
    return np.rint(values)


def rotate(image, degrees):
    height, width, _ = image.shape
    rotated = np.zeros_like(image)
    inverse_rotation = np.exp(-1j * math.radians(degrees))
    for y, x in np.ndindex(height, width):
        source = complex(x + 0.5 - width / 2, height / 2 - y - 0.5) * inverse_rotation
        column = math.floor(width / 2 + source.real)
        row = math.floor(height / 2 - source.imag)
        if 0 <= row < height and 0 <= column < width:
            rotated[y, x] = image[row, column]
    return rotated


def statistics(image):
    image = image.astype(float)
    top_left = image[: math.ceil(image.shape[0] / 2), : math.ceil(image.shape[1] / 2)]
    return dict(
        zip(
            ("mean_r", "mean_g", "mean_b", "corner"),
            (*image.mean(axis=(0, 1)), top_left.mean()),
        )
    )


class StoredModel:
    def __init__(self, data_dir):
        self.codes = {
            (row["kind"], row["term"]): row["code"]
            for row in load(data_dir, "vocab_terms")
        }
        self.trees = load(data_dir, "forest_trees")
        self.backbone = next(
            row for row in load(data_dir, "backbones") if row["backbone"] == "patch8"
        )
        self.kernel = np.reshape(self.backbone["kernel"], (-1, 3, 8, 8))
        self.weights = {
            row["tensor"]: np.reshape(row["weights"], row["shape"])
            for row in load(data_dir, "model_weights")
        }

    def features(self, image):
        patches = normalize(center_crop(image)[1]).reshape(28, 8, 28, 8, 3)
        feature_maps = np.einsum("aybxc,fcyx->abf", patches, self.kernel, optimize=True)
        return np.maximum(feature_maps + self.backbone["bias"], 0).mean(axis=(0, 1))

    def embedding(self, image):
        return self._layer("projector", self.features(image))

    def probabilities(self, readings, soil, season, region):
        codes = [
            self.codes.get(key, 0)
            for key in (("soil", soil), ("season", season), ("region", region))
        ]
        scaled = (
            np.array([*readings, *codes]) - self.weights["scaler.mean"]
        ) / self.weights["scaler.scale"]
        votes = np.zeros(8)
        for tree in self.trees:
            node = tree["nodes"][0]
            while node["feature"] >= 0:
                branch = (
                    "left_child"
                    if scaled[node["feature"]] <= node["threshold"]
                    else "right_child"
                )
                node = tree["nodes"][node[branch]]
            votes[tree["class_codes"]] += np.array(node["weights"]) / sum(
                node["weights"]
            )
        return votes / len(self.trees)

    def heads(self, fused_features):
        logits = self._layer(
            "logits", self._layer("hidden2", self._layer("hidden1", fused_features))
        )
        risk_logit = self._layer(
            "risk2", np.maximum(self._layer("risk1", fused_features), 0)
        )[0]
        return logits, 1 / (1 + math.exp(-risk_logit))

    def _layer(self, name, inputs):
        params = {
            tensor.split(".")[1]: values
            for tensor, values in self.weights.items()
            if tensor.startswith(name)
        }
        outputs = params["weight"] @ inputs + params["bias"]
        if "mean" not in params:
            return outputs
        return np.maximum(
            (outputs - params["mean"]) / np.sqrt(params["var"] + 1e-5) * params["gamma"]
            + params["beta"],
            0,
        )


def log_softmax(logits):
    return np.array(logits, float) - np.logaddexp.reduce(np.array(logits, float))


def loss(logits, y_true, risk_pred, risk_true):
    log_probs = log_softmax(logits)
    return (
        -0.9 * log_probs[y_true]
        - 0.1 * log_probs.mean()
        + 0.1 * (risk_pred - risk_true) ** 2
    )


def macro_f1(pairs):
    pairs = list(pairs)
    labels = {label for pair in pairs for label in pair}
    return np.mean(
        [
            2 * pairs.count((label, label)) / sum(pair.count(label) for pair in pairs)
            for label in labels
        ]
    )
