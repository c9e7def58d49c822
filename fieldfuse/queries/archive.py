"""Queries over the photo archive and the datasets built from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldfuse.images.table import CHANNEL_MEAN_COLUMNS, STATISTICS, map_images
from fieldfuse.inputs import Inputs
from fieldfuse.operators import slots
from fieldfuse.operators.encoding import CATEGORY_CODES, CLASS_CODE, READINGS
from fieldfuse.operators.lookups import attach_priors
from fieldfuse.operators.photos import class_folders, count_photos
from fieldfuse.plans import dataset
from fieldfuse.plans.stores import scan_photos
from fieldfuse.queries.shared_sql import LISTED_PHOTOS_SQL
from fieldfuse.runtime import new_shared_path


def image_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the photos directly under each class directory, with their label and size."""
    return (
        Inputs(spark, data_dir)
        .listed_photos()
        .select("path", "label", "class_idx", "n_bytes")
    )


IMAGE_INDEX_SQL = f"WITH {LISTED_PHOTOS_SQL} SELECT * FROM listed"


def asset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count photos and bytes per class and in total, to identify underrepresented or empty classes."""
    inputs = Inputs(spark, data_dir)
    return count_photos(inputs.listed_photos(), inputs.vocabulary)


ASSET_COUNTS_SQL = f"""
WITH {LISTED_PHOTOS_SQL}
SELECT coalesce(term, 'total') AS label, count(path) AS n_images, coalesce(sum(n_bytes), 0)::BIGINT AS n_bytes
FROM vocab_terms LEFT JOIN listed ON listed.label = term
WHERE kind = 'class'
GROUP BY ROLLUP (term)"""


def image_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every JPEG and PNG file into a table of RGB images, and return their sizes and colour statistics."""
    images = scan_photos(
        Inputs(spark, data_dir).photos(), new_shared_path(spark, "photo-scan")
    )
    return map_images(images, output=STATISTICS).select(
        "path", "height", "width", *CHANNEL_MEAN_COLUMNS, "corner"
    )


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each photo's position in a seeded random permutation of its class."""
    return slots.shuffle_photos(Inputs(spark, data_dir).listed_photos()).select(
        "path", "label", "pool", "position"
    )


def slot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many slots a build could fill per class, region and season, and how many lack a photo."""
    inputs = Inputs(spark, data_dir)
    return slots.slot_coverage(inputs.listed_photos(), inputs.vocabulary)


SLOT_COVERAGE_SQL = f"""
WITH {LISTED_PHOTOS_SQL},
grid AS (
    SELECT label, regions.term AS region, seasons.term AS season, pool,
           20 * row_number() OVER (PARTITION BY label ORDER BY regions.code, seasons.code) AS needed
    FROM (SELECT label, count(*) AS pool FROM listed GROUP BY label)
    JOIN vocab_terms regions ON regions.kind = 'region'
    JOIN vocab_terms seasons ON seasons.kind = 'season'
)
SELECT label, region, season, pool, least(20, greatest(0, pool - needed + 20))::INT AS n_filled,
       20 - n_filled AS n_dropped, greatest(0, pool - needed) AS n_left
FROM grid"""


def expand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every slot of the classes that have photos, with its target image path and a `filled` flag."""
    inputs = Inputs(spark, data_dir)
    return slots.expand_grid(inputs.listed_photos(), inputs.vocabulary)


EXPAND_GRID_SQL = f"""
SELECT printf('images/%s__%s__%s__%03d.jpg', label, replace(region, ' ', '_'), season, replicate) AS image_path,
       label, region, season, replicate, replicate <= n_filled AS filled
FROM (SELECT *, unnest(range(1, 21))::INT AS replicate FROM ({SLOT_COVERAGE_SQL}))"""


def assign_without_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each climate record a random photo of its class, without replacement, until the photos run out."""
    inputs = Inputs(spark, data_dir)
    assigned = slots.assign_photos(
        inputs.samples(), inputs.listed_photos(), inputs.vocabulary
    )
    return assigned.select("sample_id", "label", "slot", "source_path")


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dataset with 20 slots per class, region and season, and return its samples."""
    return _build(Inputs(spark, data_dir), dataset.DEFAULT_DATASET).select(
        *dataset.SAMPLE_COLUMNS
    )


def build_dataset_all_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dataset that uses every readable photo, and return its encoded samples."""
    return _build(
        Inputs(spark, data_dir), dataset.DatasetSettings(replicates=None)
    ).select(
        "image_path",
        "source_path",
        "label",
        CLASS_CODE,
        "replicate",
        *CATEGORY_CODES,
        *READINGS,
        "disease_probability",
        "disease_label",
    )


def build_from_folder_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dataset from every readable photo, reading the last class from `uploads` instead of its own directory.

    Uses 96 x 96 images, a risk deviation of 0.02 and a disease label threshold of 0.3. Returns each sample with its
    prior and the dimensions and mean pixel value of its stored image.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = new_shared_path(spark, "dataset")
    folder_map = {inputs.vocabulary.classes[-1]: "uploads"}
    settings = dataset.DatasetSettings(
        replicates=None,
        image_size=96,
        label_threshold=0.3,
        risk_deviation=0.02,
        folder_map=folder_map,
    )
    samples = attach_priors(
        _build(inputs, settings, output_dir).drop("crop"),
        inputs.table("risk_priors"),
        how="inner",
    )
    images = (
        dataset.image_store(spark, output_dir)
        .current()
        .select("image_path", "height", "width", "pixels")
    )
    return samples.join(map_images(images, output=STATISTICS), "image_path").select(
        "source_path",
        "label",
        CLASS_CODE,
        "image_path",
        "region",
        "season",
        "base_risk",
        "disease_probability",
        "disease_label",
        "height",
        "width",
        (sum(map(col, CHANNEL_MEAN_COLUMNS)) / 3).alias("mean_value"),
    )


def _build(
    inputs: Inputs, settings: dataset.DatasetSettings, output_dir: str | None = None
) -> DataFrame:
    photos = inputs.photos(class_folders(inputs.vocabulary, settings.folder_map))
    output_dir = output_dir or new_shared_path(inputs.spark, "dataset")
    return dataset.build_dataset(
        photos, inputs.vocabulary, inputs.lookup(), output_dir, settings
    )
