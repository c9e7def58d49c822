"""The fusion network.

features -> projector -> embedding --+-> hidden1 -> hidden2 -> logits
forest probabilities ----------------+-> risk1 -> risk2 -> risk
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from fieldfuse.functions.scores import predicted_class
from fieldfuse.models.forest import PROBABILITIES, Forest, ForestScorer
from fieldfuse.models.matrices import Tensors, matrix_udf
from fieldfuse.models.scaler import SCALED
from fieldfuse.runtime import broadcast_once

# Hidden layer widths for a newly initialised network.
WIDTHS = {"projector": 256, "hidden1": 256, "hidden2": 128, "risk1": 64}

# Training dropout rates by layer. These layers are also followed by batch normalisation.
DROPOUT = {"projector": 0.3, "hidden1": 0.4, "hidden2": 0.3}
NORM_INITIAL_VALUES = {"mean": 0.0, "var": 1.0, "gamma": 1.0, "beta": 0.0}
NORM_EPSILON = 1e-5

LAYERS = ("projector", "hidden1", "hidden2", "logits", "risk1", "risk2")
TENSOR_NAMES = (
    *(f"{layer}.{part}" for layer in LAYERS for part in ("weight", "bias")),
    *(f"{layer}.{part}" for layer in DROPOUT for part in NORM_INITIAL_VALUES),
)
HEAD_FIELDS = "logits array<double>, risk_pred double"


@dataclass(frozen=True, eq=False)
class Network:
    """Network weights keyed by tensor name. Inference uses the stored batch norm statistics and no dropout."""

    tensors: Tensors

    @classmethod
    def from_tensors(cls, tensors: Tensors) -> "Network":
        """Build a network from the required tensors, ignoring any others."""
        if missing := [name for name in TENSOR_NAMES if name not in tensors]:
            raise ValueError(f"the weights lack the tensors {missing}")
        return cls({name: tensors[name] for name in TENSOR_NAMES})

    @classmethod
    def fresh(cls, n_features: int, n_classes: int, seed: int) -> "Network":
        """Initialise a network with weights and biases sampled uniformly within +/- 1 / sqrt(fan_in)."""
        n_fused = WIDTHS["projector"] + n_classes
        input_dims = (
            n_features,
            n_fused,
            WIDTHS["hidden1"],
            WIDTHS["hidden2"],
            n_fused,
            WIDTHS["risk1"],
        )
        output_dims = WIDTHS | {"logits": n_classes, "risk2": 1}
        rng, tensors = np.random.default_rng(seed), {}
        for layer, fan_in in zip(LAYERS, input_dims):
            bound = 1 / math.sqrt(fan_in)
            tensors[f"{layer}.weight"] = rng.uniform(
                -bound, bound, (output_dims[layer], fan_in)
            )
            tensors[f"{layer}.bias"] = rng.uniform(-bound, bound, output_dims[layer])
            if layer in DROPOUT:
                tensors |= {
                    f"{layer}.{part}": np.full(output_dims[layer], value)
                    for part, value in NORM_INITIAL_VALUES.items()
                }
        return cls.from_tensors(
            {name: values.astype(np.float32) for name, values in tensors.items()}
        )

    @property
    def n_classes(self) -> int:
        return len(self.tensors["logits.bias"])

    @property
    def n_fused(self) -> int:
        return self.tensors["hidden1.weight"].shape[1]

    def check_features(self, n_features: int) -> None:
        expected = self.tensors["projector.weight"].shape[1]
        if n_features != expected:
            raise ValueError(
                f"the projector takes {expected} features, but the backbone gives {n_features}"
            )

    def check_probabilities(self, n_probabilities: int) -> None:
        n_fused = len(self.tensors["projector.bias"]) + n_probabilities
        if not n_fused == self.n_fused == self.tensors["risk1.weight"].shape[1]:
            raise ValueError(
                f"the heads take {self.n_fused} values, but the fused vector has {n_fused}"
            )

    def embed(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(self._apply("projector", features), 0)

    def heads(
        self, embedding: np.ndarray, probabilities: np.ndarray
    ) -> dict[str, np.ndarray]:
        fused = np.hstack([embedding, probabilities])
        hidden = np.maximum(
            self._apply("hidden2", np.maximum(self._apply("hidden1", fused), 0)), 0
        )
        risk = sigmoid(self._apply("risk2", np.maximum(self._apply("risk1", fused), 0)))
        return {"logits": self._apply("logits", hidden), "risk_pred": risk[:, 0]}

    def forward(
        self, features: np.ndarray, probabilities: np.ndarray
    ) -> dict[str, np.ndarray]:
        return self.heads(self.embed(features), probabilities)

    def heads_over_forest(
        self, scorer: ForestScorer, embedding: np.ndarray, scaled: np.ndarray
    ) -> dict[str, np.ndarray]:
        probabilities = scorer.probabilities(scaled)
        return self.heads(embedding, probabilities) | {PROBABILITIES: probabilities}

    def heads_under_each(
        self, scenario_probs: np.ndarray, embedding: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the risk and top class probability for every pair of embedding and row of forest probabilities."""
        risk, confidence = np.empty((2, len(embedding), len(scenario_probs)))
        for index, probabilities in enumerate(scenario_probs):
            outputs = self.heads(embedding, np.tile(probabilities, (len(embedding), 1)))
            risk[:, index], confidence[:, index] = outputs["risk_pred"], softmax(
                outputs["logits"]
            ).max(axis=1)
        return {"risk": risk, "confidence": confidence}

    def score_features(self, df: DataFrame) -> DataFrame:
        """Add `logits`, `risk_pred` and `y_pred` to rows with backbone `features` and forest `probabilities`."""
        forward_udf = matrix_udf(df.sparkSession, self.forward, HEAD_FIELDS)
        return _with_outputs(df, forward_udf("features", PROBABILITIES))

    def score_embeddings(self, df: DataFrame, forest: Forest) -> DataFrame:
        """Score `embedding` and `scaled` features like `score_features`, adding `probabilities` in the same pass."""
        score_fn = functools.partial(self.heads_over_forest, forest.voter)
        broadcast_fn = broadcast_once(df.sparkSession, self, forest, score_fn)
        heads_udf = matrix_udf(
            df.sparkSession,
            broadcast_fn,
            f"{HEAD_FIELDS}, {PROBABILITIES} array<double>",
        )
        return _with_outputs(df, heads_udf("embedding", SCALED))

    def _apply(self, layer: str, inputs: np.ndarray) -> np.ndarray:
        weight, bias = self._folded[layer]
        return inputs @ weight + bias

    @functools.cached_property
    def _folded(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weight and bias with batch normalisation folded in.

        Uses float64 because float32 rounding could give identical requests different results in different batches.
        """
        tensors = {
            name: values.astype(np.float64) for name, values in self.tensors.items()
        }
        folded = {}
        for layer in LAYERS:
            weight = tensors[f"{layer}.weight"].T
            bias = tensors[f"{layer}.bias"]
            if layer in DROPOUT:
                scale = tensors[f"{layer}.gamma"] / np.sqrt(
                    tensors[f"{layer}.var"] + NORM_EPSILON
                )
                weight = weight * scale
                bias = (bias - tensors[f"{layer}.mean"]) * scale + tensors[
                    f"{layer}.beta"
                ]
            folded[layer] = weight, bias
        return folded


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _with_outputs(df: DataFrame, outputs: Column) -> DataFrame:
    y_pred = predicted_class("_outputs.logits").alias("y_pred")
    return (
        df.withColumn("_outputs", outputs)
        .select("*", "_outputs.*", y_pred)
        .drop("_outputs")
    )
