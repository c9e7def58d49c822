"""Build training examples for the network from samples and their images."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, size, when

from fieldfuse.functions.draws import DEFAULT_SEED
from fieldfuse.images.augmentation import EVALUATION_EPOCH, transform_images_by_epoch
from fieldfuse.images.table import TENSOR, OutputSpec, is_whole
from fieldfuse.images.views import (
    DEFAULT_IMAGE_SETTINGS,
    ImageSettings,
    apply_evaluation_transforms,
)
from fieldfuse.models.backbone import Backbone, embedding_task_count, features_output
from fieldfuse.models.climate import ClimateModel
from fieldfuse.models.descent import TrainingSettings
from fieldfuse.models.forest import PROBABILITIES
from fieldfuse.models.scaler import SCALED, Scaler
from fieldfuse.operators.encoding import CLASS_CODE
from fieldfuse.operators.joins import (
    join_lookup,
    join_wide,
    prefilter_referenced_images,
)
from fieldfuse.operators.risk import RISK_COLUMN
from fieldfuse.runtime import repartition_if_small
from fieldfuse.sources.buckets import is_bucketed

EXAMPLE_COLUMNS = ("sample_id", "split", "y_true", "risk_true", PROBABILITIES)


def with_targets(samples: DataFrame) -> DataFrame:
    """Add the target columns `y_true` (class code) and `risk_true` (risk) to encoded samples."""
    return samples.withColumns(
        {"y_true": col(CLASS_CODE), "risk_true": col(RISK_COLUMN)}
    )


def attach_images(
    samples: DataFrame, images: DataFrame, min_partitions: int = 1
) -> DataFrame:
    """Join `height`, `width` and `pixels` to each sample, dropping samples without a valid image.

    Built or packed datasets have bucketed images, so only the samples are shuffled, regardless of their count.
    Unbucketed images are repartitioned to at least `min_partitions`, unless their files already yield that many.
    """
    valid_images = images.filter(is_whole()).select(
        "image_path", "height", "width", "pixels"
    )
    joined = join_wide(samples, valid_images, "image_path", "sample_id")
    return (
        joined
        if is_bucketed(images)
        else repartition_if_small(
            joined, "sample_id", source=images, least_tasks=min_partitions
        )
    )


def tensor_examples(
    samples: DataFrame,
    images: DataFrame,
    scaler: Scaler,
    epoch: int = 1,
    seed: int = DEFAULT_SEED,
    output: OutputSpec = TENSOR,
    image_settings: ImageSettings = DEFAULT_IMAGE_SETTINGS,
) -> DataFrame:
    """Build model-ready examples for an external trainer: image tensor, scaled `climate`, `class_idx` and `prob`.

    Training rows are augmented for `epoch`; all other rows use the evaluation transform.
    """
    examples = scaler.transform(samples).select(
        "sample_id",
        "split",
        "image_path",
        col(CLASS_CODE).alias("class_idx"),
        col(RISK_COLUMN).alias("prob"),
        col(SCALED).alias("climate"),
        when(col("split") == "train", epoch).otherwise(EVALUATION_EPOCH).alias("epoch"),
    )
    return transform_images_by_epoch(
        attach_images(examples, images), "sample_id", seed, image_settings, output
    )


def pixel_examples(
    samples: DataFrame,
    images: DataFrame,
    climate: ClimateModel,
    min_partitions: int = 1,
) -> DataFrame:
    """Return each sample's targets and forest probabilities, joined with its stored image."""
    return attach_images(
        _add_forest_probabilities(samples, climate), images, min_partitions
    ).drop("image_path")


def feature_examples(
    samples: DataFrame,
    images: DataFrame,
    climate: ClimateModel,
    backbones: dict[str, Backbone],
    settings: TrainingSettings,
    image_settings: ImageSettings = DEFAULT_IMAGE_SETTINGS,
) -> DataFrame:
    """Return each sample's targets and forest probabilities, with one feature column per entry in `backbones`.

    Every sample gets an evaluation view. With `augment`, training samples also get one augmented view per epoch.
    All views are embedded in one pass, so pixels are read once and training epochs read only features.
    """
    output = features_output(samples.sparkSession, **backbones)
    if settings.augment:
        # Join before transforming, because the views an image needs depend on its sample's split.
        last_epoch = when(col("split") == "train", settings.epochs).otherwise(
            EVALUATION_EPOCH
        )
        epochs = sequence(lit(EVALUATION_EPOCH), last_epoch)
        n_tasks = embedding_task_count(samples.agg(F.sum(size(epochs))).first()[0] or 0)
        per_epoch = pixel_examples(samples, images, climate, n_tasks).withColumn(
            "epoch", explode(epochs)
        )
        examples = transform_images_by_epoch(
            per_epoch, "sample_id", settings.seed, image_settings, output
        )
    else:
        embedded = apply_evaluation_transforms(
            prefilter_referenced_images(images.filter(is_whole()), samples),
            image_settings,
            output,
        )
        examples = join_lookup(
            _add_forest_probabilities(samples, climate),
            embedded,
            "image_path",
            "sample_id",
        )
    return examples.select(*EXAMPLE_COLUMNS, *backbones, "epoch")


def _add_forest_probabilities(samples: DataFrame, climate: ClimateModel) -> DataFrame:
    return climate.score(with_targets(samples)).select(
        *EXAMPLE_COLUMNS, "image_path", lit(EVALUATION_EPOCH).alias("epoch")
    )
