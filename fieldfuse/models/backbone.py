"""Image backbones that extract a feature vector from a normalized tensor."""

import math
import weakref
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import onnxruntime
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldfuse.images.table import OutputSpec
from fieldfuse.models.matrices import Tensors
from fieldfuse.runtime import MIB, collect_small_table, create_local_df
from fieldfuse.sources.tables import SCHEMAS

DEFAULT_BACKBONE = "patch8"
DEEP_BACKBONE = "deep"
FEATURE_FIELDS = "n_features int, norm double, features array<float>"
MAX_BLOCKS = 200

# About 14 views of 224 x 224.
VIEW_GROUP_BYTES = 8 * MIB

# At 512 features per view, a task outputs 40 MB, small enough to sort for a partitioned write without spilling.
VIEWS_PER_TASK = 20_000

_sessions = weakref.WeakKeyDictionary()


class ConvBlock(NamedTuple):
    """Non-overlapping convolution with ReLU. For each patch x, output channel f is max(0, kernel[f] . x + bias[f]).

    `kernel` has shape (outputs, inputs, patch_size, patch_size).
    """

    kernel: np.ndarray
    bias: np.ndarray

    def squares(self, tensor: np.ndarray) -> np.ndarray:
        """Unfold a channel-first tensor into one row per patch (im2col), matching the flattened kernel layout."""
        _, n_inputs, patch_size, _ = self.kernel.shape
        grid = tensor.reshape(
            n_inputs, -1, patch_size, tensor.shape[2] // patch_size, patch_size
        )
        return grid.transpose(1, 3, 0, 2, 4).reshape(-1, n_inputs * patch_size**2)

    def activations(self, patches: np.ndarray) -> np.ndarray:
        pre_activations = patches @ self.kernel.reshape(len(self.bias), -1).T
        pre_activations += self.bias
        return pre_activations.clip(0, np.inf, out=pre_activations)

    def by_inputs(self, grad_pre_activations: np.ndarray) -> np.ndarray:
        """Backpropagate a gradient from this block's pre-activations to the previous block's activations."""
        (_, n_inputs, patch_size, _), grid_size = self.kernel.shape, math.isqrt(
            len(grad_pre_activations)
        )
        grid = (grad_pre_activations @ self.kernel.reshape(len(self.bias), -1)).reshape(
            grid_size, grid_size, n_inputs, patch_size, patch_size
        )
        return grid.transpose(0, 3, 1, 4, 2).reshape(-1, n_inputs)


class BlockForwardState(NamedTuple):
    block: ConvBlock
    squares: np.ndarray
    activations: np.ndarray


@dataclass(frozen=True, eq=False)
class Backbone:
    """An ONNX network that maps [batch, 3, size, size] to `n_features` values, such as an exported ResNet.

    A patch network can be defined by its weights instead: feature f is the mean of
    max(0, kernel[f] . x + bias[f]) over all patches x of side length `patch`, taken from the input tensor or from the
    output of the `stem` blocks. This form supports fine-tuning.
    """

    name: str
    n_features: int
    onnx: bytes | None = None
    patch: int | None = None
    kernel: np.ndarray | None = None
    bias: np.ndarray | None = None
    stem: Sequence[ConvBlock] = ()

    @classmethod
    def from_table(
        cls, backbones: DataFrame, name: str = DEFAULT_BACKBONE
    ) -> "Backbone":
        matches = collect_small_table(
            backbones.filter(col("backbone") == name), f"backbone {name}", 1
        )
        if not matches.num_rows:
            raise ValueError(f"unknown backbone {name!r}")
        kernel, bias = (matches[column].to_numpy()[0] for column in ("kernel", "bias"))
        n_features, onnx, patch_size = (
            matches[column][0].as_py() for column in ("n_features", "onnx", "patch")
        )
        return cls(name, n_features, onnx, patch_size, kernel, bias)

    @classmethod
    def from_blocks(
        cls, backbone_blocks: DataFrame, name: str = DEEP_BACKBONE
    ) -> "Backbone":
        """Build a backbone from a table of blocks, applied in `position` order."""
        rows = (
            collect_small_table(backbone_blocks, f"backbone {name}", MAX_BLOCKS)
            .sort_by("position")
            .to_pylist()
        )
        if not rows:
            raise ValueError(f"backbone {name} has no blocks")
        *stem, last_block = (
            ConvBlock(
                np.float32(row["kernel"]).reshape(
                    row["n_outputs"], row["n_inputs"], row["patch"], row["patch"]
                ),
                np.float32(row["bias"]),
            )
            for row in rows
        )
        return cls(
            name,
            len(last_block.bias),
            None,
            rows[-1]["patch"],
            last_block.kernel.ravel(),
            last_block.bias,
            stem,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark, [vars(self) | {"backbone": self.name}], SCHEMAS["backbones"]
        )

    def features(self, tensor: np.ndarray) -> np.ndarray:
        if self.onnx is None:
            return self.trace(tensor)[-1].activations.mean(axis=0)
        session = _sessions.get(self) or _sessions.setdefault(
            self, _open_session(self.onnx)
        )
        return session.run(None, {session.get_inputs()[0].name: tensor[None]})[
            0
        ].ravel()

    def trace(self, tensor: np.ndarray) -> list[BlockForwardState]:
        """Run a forward pass on a square tensor and return each block's input patches and activations."""
        last_block = ConvBlock(
            self.kernel.reshape(self.n_features, -1, self.patch, self.patch), self.bias
        )
        states = []
        for block in (*self.stem, last_block):
            if states:
                grid_size = math.isqrt(len(states[-1].activations))
                tensor = states[-1].activations.T.reshape(-1, grid_size, grid_size)
            patches = block.squares(tensor)
            states.append(BlockForwardState(block, patches, block.activations(patches)))
        return states


def stem_to_tensors(stem: Sequence[ConvBlock]) -> Tensors:
    return {
        f"stem{i}.{param_name}": values
        for i, block in enumerate(stem)
        for param_name, values in block._asdict().items()
    }


def stem_from_tensors(tensors: Tensors) -> list[ConvBlock]:
    n_blocks = sum(name.startswith("stem") for name in tensors) // len(
        ConvBlock._fields
    )
    return [
        ConvBlock(tensors[f"stem{i}.kernel"], tensors[f"stem{i}.bias"])
        for i in range(n_blocks)
    ]


def embedding_task_count(n_views: int) -> int:
    """Return the number of tasks needed to embed `n_views`. The cost per view is independent of stored image size."""
    return math.ceil(n_views / VIEWS_PER_TASK)


def features_output(spark: SparkSession, **backbones: Backbone) -> OutputSpec:
    """Build an image output spec with one feature column per keyword argument, all computed from the same view."""
    backbones_bc = spark.sparkContext.broadcast(list(backbones.values()))
    schema = ", ".join(f"{column} array<float>" for column in backbones)
    return OutputSpec(
        schema,
        lambda view: tuple(backbone.features(view) for backbone in backbones_bc.value),
        VIEW_GROUP_BYTES,
    )


def features_with_stats_output(spark: SparkSession, backbone: Backbone) -> OutputSpec:
    """Build an image output spec with the `features` vector, its dimension and its L2 norm."""
    backbone_bc = spark.sparkContext.broadcast(backbone)

    def extract_features_with_stats(tensor: np.ndarray) -> tuple:
        features = backbone_bc.value.features(tensor)
        return len(features), np.linalg.norm(features.astype(np.float64)), features

    return OutputSpec(FEATURE_FIELDS, extract_features_with_stats, VIEW_GROUP_BYTES)


def _open_session(onnx: bytes) -> onnxruntime.InferenceSession:
    """Create a single-threaded inference session, because Spark already runs one task per core."""
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    return onnxruntime.InferenceSession(
        onnx, options, providers=["CPUExecutionProvider"]
    )
