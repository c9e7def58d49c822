"""End-to-end model for scoring a photo together with its climate readings."""

import functools
import json
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fieldfuse.images.table import OutputSpec, Transform, is_whole, map_images
from fieldfuse.images.views import DEFAULT_IMAGE_SETTINGS, ImageSettings
from fieldfuse.models.backbone import (
    DEFAULT_BACKBONE,
    Backbone,
    stem_from_tensors,
    stem_to_tensors,
)
from fieldfuse.models.climate import ClimateModel
from fieldfuse.models.forest import Forest
from fieldfuse.models.matrices import (
    Tensors,
    fingerprint,
    load_tensors,
    read_tensors,
    save_tensors,
)
from fieldfuse.models.network import Network
from fieldfuse.models.scaler import Scaler
from fieldfuse.operators.joins import join_lookup
from fieldfuse.runtime import broadcast_once, run_in_parallel
from fieldfuse.sources import files
from fieldfuse.sources.decoding import decode_photos
from fieldfuse.sources.tables import (
    read_committed_table,
    read_table,
    table_path,
    write_table,
)
from fieldfuse.vocabulary import Vocabulary


def embed_images(
    images: DataFrame,
    backbone: Backbone,
    network: Network,
    transform: Transform = DEFAULT_IMAGE_SETTINGS.evaluation_view,
) -> DataFrame:
    """Return `image_path`, the projected `embedding` and its Euclidean `norm` for each valid image."""
    network.check_features(backbone.n_features)
    models_bc = broadcast_once(
        images.sparkSession, network, backbone, (backbone, network)
    )

    def embed(tensor: np.ndarray) -> tuple:
        worker_backbone, worker_network = models_bc.value
        embedding = worker_network.embed(worker_backbone.features(tensor))
        return np.linalg.norm(embedding), embedding.astype(np.float32)

    output = OutputSpec("norm double, embedding array<float>", embed)
    return map_images(images.filter(is_whole()), transform, output).select(
        "image_path", "norm", "embedding"
    )


def climate_folder(model_dir: str) -> str:
    return f"{model_dir}/climate"


@dataclass(frozen=True)
class DiseaseModel:
    vocabulary: Vocabulary
    climate: ClimateModel
    backbone: Backbone
    network: Network
    image_settings: ImageSettings = DEFAULT_IMAGE_SETTINGS

    def __post_init__(self) -> None:
        self.network.check_features(self.backbone.n_features)
        self.network.check_probabilities(self.climate.forest.n_classes)
        if self.network.n_classes != self.vocabulary.n_classes:
            raise ValueError(
                "the network and the vocabulary differ in their number of classes"
            )

    def embed(self, images: DataFrame) -> DataFrame:
        return embed_images(
            images, self.backbone, self.network, self.image_settings.evaluation_view
        ).drop("norm")

    def embed_photos(self, photos: DataFrame) -> DataFrame:
        """Decode and embed the `content` of photo files, using the same preprocessing as the training images."""
        decoded = decode_photos(photos, "image_path")
        return embed_images(
            decoded, self.backbone, self.network, self.image_settings.photo_view
        ).drop("norm")

    def score(
        self,
        df: DataFrame,
        images: DataFrame,
        row_key: str = "sample_id",
        how: str = "inner",
    ) -> DataFrame:
        """Add `probabilities`, `embedding`, `logits`, `y_pred` and `risk_pred` to rows with raw features.

        Each image is embedded once, in the task that reads it, and only the embedding is joined to `df`
        on `image_path`. With `how="left"`, rows without a valid image are kept with null results.
        """
        return self.score_embedded(df, self.embed(images), row_key, how)

    def score_embedded(
        self, df: DataFrame, embeddings: DataFrame, row_key: str, how: str = "inner"
    ) -> DataFrame:
        """Score rows like `score`, using embeddings precomputed by `embed`."""
        joined = join_lookup(df, embeddings, "image_path", row_key, how)
        return self.network.score_embeddings(
            self.climate.scaler.transform(joined), self.climate.forest
        )

    def fingerprint(self) -> str:
        backbone = (
            self.backbone.kernel if self.backbone.onnx is None else self.backbone.onnx
        )
        settings_json = json.dumps(self.image_settings.describe()).encode()
        return fingerprint(
            [
                self.climate.fingerprint().encode(),
                settings_json,
                backbone,
                *self._tensors().values(),
            ]
        )

    def _tensors(self) -> Tensors:
        return self.network.tensors | stem_to_tensors(self.backbone.stem)

    def save(self, spark: SparkSession, path: str, with_climate: bool = True) -> None:
        """Save the model, overwriting any existing one. Disable `with_climate` if that part is already saved there.

        `model.json` is written last with a checksum of the other artifacts, so a mix of different saves fails to load.
        """
        writes = [
            lambda: save_tensors(spark, self._tensors(), f"{path}/network"),
            lambda: write_table(self.backbone.to_table(spark), f"{path}/backbone"),
        ]
        if with_climate:
            writes.append(lambda: self.climate.save(spark, climate_folder(path)))
        run_in_parallel(spark, writes)
        files.write_document(
            spark,
            f"{path}/model.json",
            {
                "vocabulary": self.vocabulary.terms,
                "image_settings": self.image_settings.describe(),
                "backbone": self.backbone.name,
                "fingerprint": self.fingerprint(),
            },
        )

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, backbone_name: str = DEFAULT_BACKBONE
    ) -> "DiseaseModel":
        """Load a model from the `vocab_terms`, `model_weights`, `forest_trees` and `backbones` tables."""
        load_table = functools.partial(read_table, spark, data_dir)
        vocabulary = Vocabulary.from_table(load_table("vocab_terms"))
        tensors, forest, backbone = run_in_parallel(
            spark,
            [
                lambda: read_tensors(load_table("model_weights")),
                lambda: Forest.from_table(
                    load_table("forest_trees"), vocabulary.n_classes
                ),
                lambda: Backbone.from_table(load_table("backbones"), backbone_name),
            ],
        )
        climate = ClimateModel(Scaler.from_tensors(tensors), forest)
        return cls(vocabulary, climate, backbone, Network.from_tensors(tensors))

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        evaluation_transform: Transform | None = None,
    ) -> "DiseaseModel":
        """Load a saved model or a directory of model tables. Fails if the model is incomplete or inconsistent.

        Image transform chains are saved with the model. Pass `evaluation_transform` only if it was a plain function.
        """
        if files.exists(spark, table_path(path, "model_weights")):
            return cls.from_tables(spark, path)
        metadata = files.read_json_document(spark, f"{path}/model.json")
        settings = ImageSettings.parse(metadata["image_settings"], evaluation_transform)
        climate, backbone, tensors = run_in_parallel(
            spark,
            [
                lambda: ClimateModel.load(spark, climate_folder(path)),
                lambda: Backbone.from_table(
                    read_committed_table(spark, f"{path}/backbone", "backbones"),
                    metadata["backbone"],
                ),
                lambda: load_tensors(spark, f"{path}/network"),
            ],
        )
        backbone = replace(backbone, stem=stem_from_tensors(tensors))
        model = cls(
            Vocabulary(metadata["vocabulary"]),
            climate,
            backbone,
            Network.from_tensors(tensors),
            settings,
        )
        if model.fingerprint() != metadata["fingerprint"]:
            raise FileNotFoundError(f"{path} holds pieces of different saves")
        return model
