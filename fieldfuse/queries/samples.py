"""Queries that validate, summarize and enrich the labelled samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from fieldfuse.inputs import Inputs
from fieldfuse.models import examples
from fieldfuse.operators import risk
from fieldfuse.operators.encoding import READINGS, count_unknown_categories
from fieldfuse.operators.lookups import attach_priors, attach_profiles
from fieldfuse.operators.noise import sample_readings, sample_risk
from fieldfuse.operators.validation import audit_images
from fieldfuse.plans.dataset import (
    pack_dataset,
    read_dataset,
    read_samples,
    write_manifest,
)
from fieldfuse.plans.screening import screen_samples
from fieldfuse.queries.shared_sql import PRIORS_SQL, PROFILES_SQL, in_vocabulary_sql
from fieldfuse.runtime import new_shared_path
from fieldfuse.sources.text import write_csv

IS_VALID_IMAGE_SQL = "coalesce(height > 0 AND width > 0 AND octet_length(pixels) = 3 * height::BIGINT * width, false)"


def risk_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean disease probability by region and season for the risk heat map."""
    return risk.risk_pivot(Inputs(spark, data_dir).samples())


RISK_PIVOT_SQL = """
SELECT region,
       avg(disease_probability) FILTER (season = 'Spring') AS spring,
       avg(disease_probability) FILTER (season = 'Summer') AS summer,
       avg(disease_probability) FILTER (season = 'Autumn') AS autumn,
       avg(disease_probability) FILTER (season = 'Winter') AS winter
FROM leaf_samples
WHERE region IS NOT NULL AND season IN ('Spring', 'Summer', 'Autumn', 'Winter') AND isfinite(disease_probability)
GROUP BY region"""


def risk_against_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed risk to the prior for each disease, region and season."""
    inputs = Inputs(spark, data_dir)
    return risk.compare_risk_to_prior(inputs.samples(), inputs.table("risk_priors"))


RISK_AGAINST_PRIOR_SQL = f"""
WITH {PRIORS_SQL}
SELECT label, region, season, base_risk, count(sample_id) AS n, avg(disease_probability) AS mean_risk,
       avg((disease_probability >= 0.45)::INT) AS positive_share,
       avg(abs(disease_probability - base_risk)) AS mean_abs_gap
FROM priors LEFT JOIN (FROM leaf_samples WHERE isfinite(disease_probability)) USING (label, region, season)
GROUP BY label, region, season, base_risk"""


def threshold_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's binary disease label, or null if its probability is not finite."""
    return (
        Inputs(spark, data_dir)
        .samples()
        .select("sample_id", risk.disease_label().alias("disease_label"))
    )


THRESHOLD_LABEL_SQL = """
SELECT sample_id, if(isfinite(disease_probability), (disease_probability >= 0.45)::INT, NULL) AS disease_label
FROM leaf_samples"""


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples on each side of the risk threshold."""
    return risk.label_balance(Inputs(spark, data_dir).samples())


LABEL_BALANCE_SQL = """
SELECT disease_label, n, n / sum(n) OVER () AS share, (row_number() OVER (ORDER BY n DESC, disease_label))::INT AS rank
FROM (
    SELECT (disease_probability >= 0.45)::INT AS disease_label, count(*) AS n
    FROM leaf_samples WHERE isfinite(disease_probability) GROUP BY disease_label
)"""


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the single-record dataset manifest as JSON and return its counts, diseases and regions."""
    manifest = write_manifest(
        Inputs(spark, data_dir).samples(), new_shared_path(spark, "manifest")
    )
    return manifest.drop("dataset_name", "version", "image_size")


DATASET_MANIFEST_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT label) AS num_classes,
       count(*) FILTER (isfinite(disease_probability) AND disease_probability >= 0.45) AS n_positive,
       count(*) FILTER (isfinite(disease_probability) AND disease_probability < 0.45) AS n_negative,
       array(SELECT label FROM leaf_samples WHERE label IS NOT NULL GROUP BY 1 ORDER BY min(sample_id)) AS diseases,
       array(SELECT region FROM leaf_samples WHERE region IS NOT NULL GROUP BY 1 ORDER BY min(sample_id)) AS regions
FROM leaf_samples"""


def sample_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the samples as CSV, overwrite the output with a second write and read it back."""
    samples = Inputs(spark, data_dir).samples()
    path = new_shared_path(spark, "samples-csv")
    write_csv(samples, path)
    write_csv(samples, path)
    return read_samples(spark, path)


SAMPLE_CSV_ROUND_TRIP_SQL = """
SELECT sample_id, nullif(image_path, '') AS image_path, nullif(label, '') AS label, nullif(crop, '') AS crop,
       nullif(region, '') AS region, nullif(season, '') AS season,
       if(isnan(avg_temperature_c), NULL, avg_temperature_c) AS avg_temperature_c,
       if(isnan(humidity_pct), NULL, humidity_pct) AS humidity_pct,
       if(isnan(rainfall_mm), NULL, rainfall_mm) AS rainfall_mm,
       nullif(soil_type, '') AS soil_type,
       if(isnan(soil_ph), NULL, soil_ph) AS soil_ph,
       if(isnan(disease_probability), NULL, disease_probability) AS disease_probability
FROM leaf_samples"""


def sample_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid samples and return one row per field that failed validation."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_shared_path(spark, "screening")
    _, quarantined = screen_samples(
        inputs.samples(), inputs.images(), inputs.vocabulary, output_dir
    )
    return quarantined.select("sample_id", inline("problems"))


SAMPLE_VALIDATION_SQL = f"""
UNPIVOT (
    SELECT sample_id,
           CASE WHEN label IS NULL THEN 'missing' WHEN NOT {in_vocabulary_sql("class", "label")} THEN 'unknown' END AS label,
           CASE WHEN region IS NULL THEN 'missing'
                WHEN NOT {in_vocabulary_sql("region", "region")} THEN 'unknown' END AS region,
           CASE WHEN season IS NULL THEN 'missing'
                WHEN NOT {in_vocabulary_sql("season", "season")} THEN 'unknown' END AS season,
           CASE WHEN soil_type IS NULL THEN 'missing'
                WHEN NOT {in_vocabulary_sql("soil", "soil_type")} THEN 'unknown' END AS soil_type,
           if(isfinite(avg_temperature_c), NULL, 'missing') AS avg_temperature_c,
           if(isfinite(humidity_pct), NULL, 'missing') AS humidity_pct,
           if(isfinite(rainfall_mm), NULL, 'missing') AS rainfall_mm,
           if(isfinite(soil_ph), NULL, 'missing') AS soil_ph,
           if(isfinite(disease_probability), NULL, 'missing') AS disease_probability,
           CASE WHEN image_path IS NULL THEN 'missing' WHEN height IS NULL THEN 'no_image'
                WHEN NOT {IS_VALID_IMAGE_SQL} THEN 'broken_image' END AS image_path
    FROM leaf_samples LEFT JOIN sample_images USING (image_path)
) ON COLUMNS(* EXCLUDE sample_id) INTO NAME field VALUE problem"""


def attach_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join labelled samples to their image pixels, dropping samples without a valid image."""
    inputs = Inputs(spark, data_dir)
    joined = examples.attach_images(
        inputs.samples().select("sample_id", "label", "image_path"), inputs.images()
    )
    return joined.select(
        "sample_id", "label", "image_path", "height", "width", "pixels"
    )


ATTACH_IMAGES_SQL = f"""
SELECT sample_id, label, image_path, height, width, pixels
FROM leaf_samples JOIN sample_images USING (image_path) WHERE {IS_VALID_IMAGE_SQL}"""


def attach_bucketed_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `attach_images` join on a bucketed copy of the dataset, so the join does not shuffle pixel data."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_shared_path(spark, "packed")
    pack_dataset(inputs.samples(), inputs.images(), output_dir)
    samples, images = read_dataset(spark, output_dir)
    joined = examples.attach_images(samples.select("sample_id", "image_path"), images)
    return joined.select("sample_id", "image_path", "height", "width", "pixels")


ATTACH_BUCKETED_IMAGES_SQL = f"SELECT * EXCLUDE label FROM ({ATTACH_IMAGES_SQL})"


def image_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the paths of images that are missing, corrupt, unreferenced or shared by multiple samples."""
    inputs = Inputs(spark, data_dir)
    return audit_images(inputs.samples(), inputs.images())


IMAGE_STORE_AUDIT_SQL = f"""
SELECT image_path, coalesce(n, 0) AS n_samples,
       CASE WHEN height IS NULL THEN 'missing' WHEN NOT {IS_VALID_IMAGE_SQL} THEN 'broken'
            WHEN n IS NULL THEN 'unused' WHEN n > 1 THEN 'reused' END AS finding
FROM (SELECT image_path, count(*) AS n FROM leaf_samples WHERE image_path IS NOT NULL GROUP BY image_path)
FULL JOIN sample_images USING (image_path)
WHERE finding IS NOT NULL"""


def unknown_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of each out-of-vocabulary category value in the samples and requests."""
    inputs = Inputs(spark, data_dir)

    def build_report(source: str, dedup_key: str | None = None) -> DataFrame:
        unknown_counts = count_unknown_categories(
            inputs.table(source), inputs.vocabulary, dedup_key
        )
        return unknown_counts.select(lit(source).alias("source"), "*")

    return build_report("leaf_samples").unionByName(
        build_report("diagnosis_requests", dedup_key="request_id")
    )


UNKNOWN_CATEGORY_REPORT_SQL = """
WITH entries AS (
    SELECT 'leaf_samples' AS source, count(*) OVER () AS total,
           unnest(['class', 'soil', 'season', 'region']) AS kind, unnest([label, soil_type, season, region]) AS value
    FROM leaf_samples
    UNION ALL
    SELECT 'diagnosis_requests', count(*) OVER (),
           unnest(['soil', 'season', 'region']), unnest([soil_type, season, region])
    FROM (SELECT DISTINCT request_id, soil_type, season, region FROM diagnosis_requests)
)
SELECT source, kind, value, count(*) AS n, count(*) / total AS share
FROM entries ANTI JOIN vocab_terms terms ON terms.kind = entries.kind AND term = value
WHERE value IS NOT NULL
GROUP BY source, kind, value, total"""


def flatten_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested profiles and priors into one lookup table keyed by label, region and season."""
    return Inputs(spark, data_dir).lookup()


FLATTEN_LOOKUP_SQL = f"""
WITH {PRIORS_SQL}, {PROFILES_SQL}
SELECT label, region, season, crop, base_risk, t, ts, h, hs, r, soil, ph
FROM priors LEFT JOIN profiles USING (region, season)"""


def attach_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sample with its regional climate profile and disease risk prior."""
    inputs = Inputs(spark, data_dir)
    with_profiles = attach_profiles(inputs.samples(), inputs.table("climate_profiles"))
    enriched = attach_priors(with_profiles, inputs.table("risk_priors"))
    return enriched.select(
        "sample_id", "t", "h", "r", "ph", "soil", "base_risk", "has_prior"
    )


ATTACH_PROFILE_SQL = f"""
WITH {PRIORS_SQL}, {PROFILES_SQL}
SELECT sample_id, t, h, r, ph, soil, base_risk, base_risk IS NOT NULL AS has_prior
FROM leaf_samples LEFT JOIN profiles USING (region, season) LEFT JOIN priors USING (label, region, season)"""


def profile_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate climate readings for each sample by adding noise to the profile for its region and season."""
    inputs = Inputs(spark, data_dir)
    with_profiles = attach_profiles(
        inputs.samples(), inputs.table("climate_profiles"), how="inner"
    )
    return sample_readings(with_profiles, "sample_id").select(
        "sample_id", "region", "season", *READINGS
    )


def risk_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a soft risk target and a binary label for each sample by adding noise to its prior."""
    inputs = Inputs(spark, data_dir)
    with_priors = attach_priors(
        inputs.samples(), inputs.table("risk_priors"), how="inner"
    )
    return sample_risk(with_priors, "sample_id").select(
        "sample_id", "base_risk", "disease_probability", "disease_label"
    )
