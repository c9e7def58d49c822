"""Queries that encode, scale, split and batch samples and requests."""

from pyspark.sql import Column, DataFrame, SparkSession

from fieldfuse.images.table import CHANNEL_MEAN_COLUMNS, STATISTICS
from fieldfuse.inputs import Inputs
from fieldfuse.models.examples import tensor_examples
from fieldfuse.models.scaler import Scaler
from fieldfuse.operators import encoding, sampling
from fieldfuse.operators.encoding import CATEGORY_CODES, CLASS_CODE, ONE_HOT_COLUMNS
from fieldfuse.operators.requests import (
    distinct_requests,
    fill_defaults,
    measured_requests,
)
from fieldfuse.plans.screening import screen_samples
from fieldfuse.queries.shared_sql import (
    COMPLETE_SAMPLES_SQL,
    FEATURE_NAMES_SQL,
    MEASURED_REQUESTS_SQL,
    scaled_features_sql,
)
from fieldfuse.runtime import checkpoint_to_shared_dir, new_shared_path

SCALED_NAMES = (
    "z_temperature",
    "z_humidity",
    "z_rainfall",
    "z_ph",
    "z_soil",
    "z_season",
    "z_region",
)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's vocabulary codes (null for unknown values) and its decoded class label."""
    inputs = Inputs(spark, data_dir)
    decoded_label = inputs.vocabulary.decode("class", CLASS_CODE).alias("decoded_label")
    encoded = encoding.ordinal_encode(inputs.samples(), inputs.vocabulary)
    return encoded.select("sample_id", CLASS_CODE, *CATEGORY_CODES, decoded_label)


ORDINAL_ENCODE_SQL = """
SELECT sample_id, class.code AS disease_class_idx, soil.code AS soil_type_encoded, seasons.code AS season_encoded,
       regions.code AS region_encoded, class.term AS decoded_label
FROM leaf_samples
LEFT JOIN vocab_terms class ON class.kind = 'class' AND class.term = label
LEFT JOIN vocab_terms soil ON soil.kind = 'soil' AND soil.term = soil_type
LEFT JOIN vocab_terms seasons ON seasons.kind = 'season' AND seasons.term = season
LEFT JOIN vocab_terms regions ON regions.kind = 'region' AND regions.term = region"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's categories, followed by one boolean column per season, region and soil term."""
    inputs = Inputs(spark, data_dir)
    return encoding.one_hot_encode(
        inputs.samples().select("sample_id", *ONE_HOT_COLUMNS), inputs.vocabulary
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete sample's class code and unscaled feature vector, for models that do their own scaling."""
    assembled = encoding.assemble_features(Inputs(spark, data_dir).complete_samples())
    return assembled.select(
        "sample_id", assembled[CLASS_CODE].alias("class_idx"), "features"
    )


ASSEMBLE_FEATURES_SQL = f"WITH {COMPLETE_SAMPLES_SQL} SELECT id AS sample_id, class_idx, features FROM complete"


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights, so that every class contributes equally to training."""
    inputs = Inputs(spark, data_dir)
    class_codes = inputs.samples().select(
        inputs.vocabulary.encode("class", "label").alias("class_idx")
    )
    label = inputs.vocabulary.decode("class", "class_idx").alias("label")
    return encoding.class_weights(class_codes, "class_idx").select(label, "*")


CLASS_WEIGHTS_SQL = """
SELECT label, code AS class_idx, count(*) AS n, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM leaf_samples JOIN vocab_terms ON kind = 'class' AND term = label
GROUP BY label, code"""


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on all complete samples, save it and return its statistics."""
    scaler = Scaler.fit(Inputs(spark, data_dir).complete_samples())
    scaler.save(spark, new_shared_path(spark, "scaler"))
    return scaler.to_table(spark)


SCALER_FIT_SQL = f"""
WITH {COMPLETE_SAMPLES_SQL}, {FEATURE_NAMES_SQL}
SELECT feature, position, count(value) AS n, avg(value) AS mean,
       if(min(value) = max(value), 1, stddev_pop(value)) AS scale
FROM feature_names
LEFT JOIN (SELECT unnest(range(7)) AS position, unnest(features) AS value FROM complete) USING (position)
GROUP BY feature, position"""


def split_and_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the complete samples, and standardize all splits with the saved training set statistics."""
    split_df = checkpoint_to_shared_dir(
        sampling.stratified_split(Inputs(spark, data_dir).complete_samples())
    )
    scaler = _fit_on_train(split_df, new_shared_path(spark, "scaler"))
    return split_df.select(
        "sample_id",
        split_df[CLASS_CODE].alias("class_idx"),
        "split",
        *_scaled_columns(scaler),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each class 70/15/15 into train, val and test, and log the split sizes."""
    split_df = checkpoint_to_shared_dir(
        sampling.stratified_split(_labelled_samples(Inputs(spark, data_dir)))
    )
    sampling.split_sizes(split_df)
    return split_df


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each class 80/20 into train and val."""
    return sampling.stratified_holdout(_labelled_samples(Inputs(spark, data_dir)))


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign samples to batches of 32 for five epochs: reshuffled for training, and in id order for evaluation."""
    return sampling.assign_batches(
        Inputs(spark, data_dir).samples().select("sample_id"), epochs=5
    )


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-epoch model input for each usable sample, with its tensor reduced to channel means."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_shared_path(spark, "examples")
    usable, _ = screen_samples(
        inputs.samples(), inputs.images(), inputs.vocabulary, output_dir
    )
    split_df = checkpoint_to_shared_dir(sampling.stratified_split(usable))
    examples = tensor_examples(
        split_df,
        inputs.images(),
        _fit_on_train(split_df, output_dir),
        output=STATISTICS,
    )
    return examples.select(
        "sample_id",
        "split",
        "class_idx",
        "prob",
        "climate",
        "n_values",
        *CHANNEL_MEAN_COLUMNS,
    )


def request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing optional request fields with defaults, and flag requests that lack a required field."""
    inputs = Inputs(spark, data_dir)
    return fill_defaults(
        distinct_requests(inputs.requests().drop("sent_at")), inputs.vocabulary
    )


REQUEST_DEFAULTS_SQL = """
SELECT DISTINCT request_id, image_path,
       if(isfinite(sent.temperature), sent.temperature, NULL) AS temperature,
       if(isfinite(sent.humidity), sent.humidity, NULL) AS humidity,
       if(isfinite(rainfall), rainfall, 10) AS rainfall,
       if(isfinite(soil_ph), soil_ph, 7.5) AS soil_ph,
       coalesce(soil_type, (SELECT term FROM vocab_terms WHERE kind = 'soil' AND code = 0)) AS soil_type,
       coalesce(season, (SELECT term FROM vocab_terms WHERE kind = 'season' AND code = 0)) AS season,
       coalesce(region, (SELECT term FROM vocab_terms WHERE kind = 'region' AND code = 0)) AS region,
       image_path IS NULL OR (isfinite(sent.temperature) AND isfinite(sent.humidity)) IS NOT TRUE AS incomplete
FROM diagnosis_requests sent"""


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's scaled input features for each request that has the required readings."""
    inputs = Inputs(spark, data_dir)
    requests = measured_requests(inputs.requests().drop("sent_at"), inputs.vocabulary)
    return requests.select("request_id", *_scaled_columns(inputs.scaler()))


REQUEST_FEATURES_SQL = f"""
WITH {MEASURED_REQUESTS_SQL}, {scaled_features_sql("measured")}
SELECT id AS request_id, z[1] AS z_temperature, z[2] AS z_humidity, z[3] AS z_rainfall, z[4] AS z_ph,
       z[5] AS z_soil, z[6] AS z_season, z[7] AS z_region
FROM scaled"""


def _labelled_samples(inputs: Inputs) -> DataFrame:
    return (
        inputs.samples()
        .filter(inputs.vocabulary.knows("class", "label"))
        .select("sample_id", "label")
    )


def _fit_on_train(split_df: DataFrame, output_dir: str) -> Scaler:
    scaler = Scaler.fit(split_df.filter(split_df["split"] == "train"))
    scaler.save(split_df.sparkSession, output_dir)
    return scaler


def _scaled_columns(scaler: Scaler) -> list[Column]:
    return [
        column.alias(name)
        for column, name in zip(scaler.columns(), SCALED_NAMES, strict=True)
    ]
