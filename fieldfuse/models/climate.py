"""The climate component of the model: a scaler and a random forest fitted on the scaled features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, concat, xxhash64

from fieldfuse.models.branches import BranchedForest
from fieldfuse.models.forest import PROBABILITIES, Forest, feature_importance
from fieldfuse.models.growing import ForestSettings, grow_forest
from fieldfuse.models.matrices import fingerprint
from fieldfuse.models.scaler import SCALED, Scaler
from fieldfuse.operators.encoding import FEATURES
from fieldfuse.sources import files
from fieldfuse.sources.tables import read_committed_table, write_table


@dataclass(frozen=True)
class ClimateModel:
    scaler: Scaler
    forest: Forest

    def __post_init__(self) -> None:
        if self.forest.feature.max() >= len(self.scaler.features):
            raise ValueError(
                "the forest splits on more features than the scaler provides"
            )

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        n_classes: int,
        settings: ForestSettings,
        features: Sequence[str] = FEATURES,
    ) -> "ClimateModel":
        """Fit the scaler and forest on encoded training samples."""
        scaler = Scaler.fit(train_df, features)
        forest, _ = grow_forest(
            scaler.transform(train_df), len(scaler.features), n_classes, settings
        )
        return cls(scaler, forest.in_memory())

    def score(self, df: DataFrame) -> DataFrame:
        """Add `scaled` and `probabilities` to rows with raw features. Use `Forest.score` if they are already scaled."""
        return self.forest.score(self.scaler.transform(df))

    def stack(self, df: DataFrame) -> DataFrame:
        """Apply `score` and add `stacked`, the probabilities concatenated with the scaled features."""
        return self.score(df).withColumn("stacked", concat(PROBABILITIES, SCALED))

    def fingerprint(self) -> str:
        return fingerprint(
            [
                self.scaler.means,
                self.scaler.scales,
                self.forest.threshold,
                self.forest.weights,
            ]
        )

    def save(
        self, spark: SparkSession, folder: str, training_data_id: str | None = None
    ) -> None:
        """Save the model, overwriting any existing one. The fingerprint is written last to detect partial saves.

        `training_data_id` identifies the training data so that `load` can validate it.
        """
        write_table(self.forest.to_table(spark), f"{folder}/trees")
        self.scaler.save(spark, folder)
        metadata = {
            "n_classes": self.forest.n_classes,
            "fingerprint": self.fingerprint(),
            "fitted_on": training_data_id,
        }
        files.write_document(spark, f"{folder}/climate.json", metadata)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, training_data_id: str | None = None
    ) -> "ClimateModel":
        """Load the model saved in `folder`.

        Raise FileNotFoundError if the save is incomplete or inconsistent, or does not match a given `training_data_id`.
        """
        metadata = files.read_json_document(spark, f"{folder}/climate.json")
        if training_data_id not in (None, metadata.get("fitted_on")):
            raise FileNotFoundError(f"the forest in {folder} was fitted on other rows")
        forest = Forest.from_table(load_trees(spark, folder), metadata["n_classes"])
        model = cls(Scaler.load(spark, folder), forest)
        if model.fingerprint() != metadata["fingerprint"]:
            raise FileNotFoundError(f"{folder} holds pieces of different saves")
        return model


@dataclass(frozen=True)
class FullClimateModel:
    """A scaler and a distributed forest of any size, whose subtrees are stored in a DataFrame."""

    scaler: Scaler
    forest: BranchedForest

    def score(self, df: DataFrame) -> DataFrame:
        """Return `sample_id`, `leaves` and `probabilities` for rows with raw features."""
        return self.forest.score(self.scaler.transform(df))

    def in_memory(self) -> ClimateModel:
        """Convert to the in-memory model used by the fusion network. Raise ValueError if the forest is too large."""
        return ClimateModel(self.scaler, self.forest.in_memory())

    def fingerprint(self) -> str:
        branches_checksum = self.forest.branches.agg(
            bit_xor(xxhash64("branch", "nodes.threshold"))
        ).first()
        return fingerprint(
            [
                self.scaler.means,
                self.scaler.scales,
                self.forest.crown.threshold,
                branches_checksum,
            ]
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, overwriting any existing one. The fingerprint is written last to detect partial saves."""
        self.forest.save(folder)
        self.scaler.save(spark, folder)
        metadata = {
            "n_classes": self.forest.crown.n_classes,
            "fingerprint": self.fingerprint(),
        }
        files.write_document(spark, f"{folder}/forest.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FullClimateModel":
        """Load the model saved in `folder`. Raise FileNotFoundError if the save is incomplete or inconsistent."""
        metadata = files.read_json_document(spark, f"{folder}/forest.json")
        model = cls(
            Scaler.load(spark, folder),
            BranchedForest.load(spark, folder, metadata["n_classes"]),
        )
        if model.fingerprint() != metadata["fingerprint"]:
            raise FileNotFoundError(f"{folder} holds pieces of different saves")
        return model


def load_trees(spark: SparkSession, folder: str) -> DataFrame:
    return read_committed_table(spark, f"{folder}/trees", "forest_trees")


def load_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature importances of the climate model saved in `folder`."""
    return feature_importance(
        load_trees(spark, folder), Scaler.load(spark, folder).features
    )
