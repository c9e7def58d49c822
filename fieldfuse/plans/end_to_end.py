"""A single job that builds a dataset from a photo archive, trains a model and runs batch prediction."""

from pyspark.sql import DataFrame, SparkSession

from fieldfuse.images.views import ImageSettings
from fieldfuse.models.backbone import Backbone
from fieldfuse.models.descent import DEFAULT_TRAINING, TrainingSettings
from fieldfuse.models.growing import DEFAULT_FOREST, ForestSettings
from fieldfuse.plans.dataset import build_dataset, photo_preparation, read_dataset
from fieldfuse.plans.prediction import predict_batch
from fieldfuse.plans.training import model_folder, train_model
from fieldfuse.sources.archive import read_photos
from fieldfuse.vocabulary import Vocabulary


def build_train_predict(
    spark: SparkSession,
    photos_path: str,
    requests_path: str,
    vocabulary: Vocabulary,
    lookup: DataFrame,
    backbone: Backbone,
    output_dir: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
    forest_settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Build, train and predict, writing to `dataset`, `training` and `prediction` under `output_dir`.

    Each step reads only the previous step's output. A restart reuses the stored images. It also reuses the saved
    forest unless archive changes have altered the training rows, which prevents test data leakage.
    """
    dataset_dir = f"{output_dir}/dataset"
    train_dir = f"{output_dir}/training"
    build_dataset(
        read_photos(spark, photos_path, vocabulary.classes),
        vocabulary,
        lookup,
        dataset_dir,
    )
    views = ImageSettings(preparation=photo_preparation(spark, dataset_dir))
    samples, images = read_dataset(spark, dataset_dir)
    train_model(
        samples,
        images,
        vocabulary,
        backbone,
        train_dir,
        settings,
        forest_settings,
        "same_rows",
        views=views,
    )
    return predict_batch(
        spark,
        requests_path,
        photos_path,
        model_folder(train_dir),
        f"{output_dir}/prediction",
    )
