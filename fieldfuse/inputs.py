"""Load DataFrames, the vocabulary and models from a directory of the standard input tables."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldfuse.images.table import is_whole
from fieldfuse.models.backbone import DEEP_BACKBONE, DEFAULT_BACKBONE, Backbone
from fieldfuse.models.climate import ClimateModel
from fieldfuse.models.disease import DiseaseModel
from fieldfuse.models.forest import Forest
from fieldfuse.models.matrices import read_tensors
from fieldfuse.models.scaler import Scaler
from fieldfuse.operators.lookups import flatten_lookup
from fieldfuse.operators.photos import list_photos
from fieldfuse.operators.validation import complete_samples
from fieldfuse.runtime import repartition_if_small
from fieldfuse.sources import files
from fieldfuse.sources.archive import read_photos
from fieldfuse.sources.tables import read_table, table_path
from fieldfuse.vocabulary import Vocabulary


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @functools.cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary.from_table(self.table("vocab_terms"))

    def archive_path(self) -> str:
        """Return the path to `photo_files.parquet` if it exists, otherwise to the raw `photo_files` directory."""
        parquet_path = self.path("photo_files")
        return (
            parquet_path
            if files.exists(self.spark, parquet_path)
            else f"{self.data_dir}/photo_files"
        )

    def photos(self, classes: Sequence[str] | None = None) -> DataFrame:
        return read_photos(self.spark, self.archive_path(), classes)

    def listed_photos(self) -> DataFrame:
        return list_photos(self.photos(self.vocabulary.classes), self.vocabulary)

    def samples(self) -> DataFrame:
        return self.table("leaf_samples")

    def complete_samples(self) -> DataFrame:
        return complete_samples(self.samples(), self.vocabulary)

    def images(self) -> DataFrame:
        return self.table("sample_images")

    def whole_images(self) -> DataFrame:
        return repartition_if_small(self.images().filter(is_whole()), "image_path")

    def requests(self) -> DataFrame:
        return self.table("diagnosis_requests")

    def scores(self) -> DataFrame:
        return self.table("epoch_scores")

    def lookup(self) -> DataFrame:
        return flatten_lookup(self.table("climate_profiles"), self.table("risk_priors"))

    def scaler(self) -> Scaler:
        weights = self.table("model_weights")
        return Scaler.from_tensors(
            read_tensors(weights.filter(weights.tensor.startswith("scaler.")))
        )

    @functools.cached_property
    def climate(self) -> ClimateModel:
        return ClimateModel(
            self.scaler(),
            Forest.from_table(self.table("forest_trees"), self.vocabulary.n_classes),
        )

    def backbone(self, name: str = DEFAULT_BACKBONE) -> Backbone:
        """Load the named backbone from `backbones`, or from `backbone_blocks` if the name is `deep`."""
        if name == DEEP_BACKBONE:
            return Backbone.from_blocks(self.table("backbone_blocks"))
        return Backbone.from_table(self.table("backbones"), name)

    def model(self) -> DiseaseModel:
        return DiseaseModel.from_tables(self.spark, self.data_dir)
