"""Selection and labelling of the photo files in an archive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, substring_index

from fieldfuse.functions.numeric import any_of
from fieldfuse.vocabulary import Vocabulary

# Recognised photo file extensions (case-sensitive).
PHOTO_EXTENSIONS = (".jpg", ".JPG", ".jpeg", ".png")


def class_folders(
    vocabulary: Vocabulary, folder_map: Mapping[str, str] | None = None
) -> list[str]:
    """Return each class's top-level folder in code order, using the class name unless `folder_map` overrides it."""
    folder_by_class = {name: name for name in vocabulary.classes} | dict(
        folder_map or {}
    )
    if unknown := folder_by_class.keys() - set(vocabulary.classes):
        raise ValueError(f"the folder map names unknown classes: {sorted(unknown)}")
    if len(set(folder_by_class.values())) < len(folder_by_class) or any(
        "/" in folder for folder in folder_by_class.values()
    ):
        raise ValueError("each class needs a top-level folder of its own")
    return list(folder_by_class.values())


def list_photos(
    photos: DataFrame,
    vocabulary: Vocabulary,
    folder_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Filter to files with a photo extension directly inside a class folder, and add `label` and `class_idx`.

    Filters on the path only. Whether the content can be decoded is validated downstream.
    """
    path = col("path")
    is_one_level_deep = path.contains("/") & (substring_index(path, "/", 2) == path)
    candidates_df = photos.filter(
        any_of(path.endswith(ext) for ext in PHOTO_EXTENSIONS) & is_one_level_deep
    )
    folder_vocab = Vocabulary({"class": class_folders(vocabulary, folder_map)})
    labelled_df = candidates_df.withColumn(
        "label", substring_index(path, "/", 1)
    ).filter(folder_vocab.knows("class", "label"))
    encoded_df = labelled_df.withColumn(
        "class_idx", folder_vocab.encode("class", "label")
    )
    return (
        encoded_df.withColumn("label", vocabulary.decode("class", "class_idx"))
        if folder_map
        else encoded_df
    )


def count_photos(photos: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `n_images` and `n_bytes` per class, including empty classes, plus a `total` row."""
    zero_counts_df = photos.sparkSession.range(1, numPartitions=1).select(
        explode(vocabulary.array("class")).alias("label"),
        lit(0).alias("n_images"),
        lit(0).alias("n_bytes"),
    )
    counts_df = photos.select("label", lit(1).alias("n_images"), "n_bytes").unionByName(
        zero_counts_df
    )
    totals_df = counts_df.rollup("label").agg(
        F.sum("n_images").alias("n_images"), F.sum("n_bytes").alias("n_bytes")
    )
    return totals_df.fillna({"label": "total"})
