"""Schemas of the standard tables, and Parquet read and write helpers."""

from pyspark.sql import DataFrame, SparkSession

from fieldfuse.sources import files

SCHEMAS = {
    "photo_files": "path string, modified_at timestamp_ntz, content binary",
    "leaf_samples": """
        sample_id bigint, image_path string, label string, crop string, region string, season string,
        avg_temperature_c double, humidity_pct double, rainfall_mm double, soil_type string,
        soil_ph double, disease_probability double""",
    "sample_images": "image_path string, height int, width int, pixels binary",
    "diagnosis_requests": """
        request_id bigint, sent_at timestamp_ntz, image_path string, temperature double, humidity double,
        rainfall double, soil_ph double, soil_type string, season string, region string""",
    "epoch_scores": """
        run_id bigint, epoch int, split string, sample_id bigint, y_true int, logits array<float>,
        risk_true double, risk_pred double, logged_at timestamp_ntz""",
    "run_histories": """
        history_id bigint, train_loss array<double>, val_loss array<double>, train_acc array<double>,
        val_acc array<double>, train_f1 array<double>, val_f1 array<double>""",
    "vocab_terms": "term string, kind string, code int",
    "climate_profiles": """
        region string,
        seasons array<struct<season: string, t: double, ts: double, h: double, hs: double, r: double,
                             soil: string, ph: double>>""",
    "risk_priors": "label string, crop string, base_risk string",
    "backbones": """
        backbone string, patch int, n_features int, kernel array<float>, bias array<float>, onnx binary""",
    "backbone_blocks": """
        block string, position int, patch int, n_inputs int, n_outputs int, kernel array<float>, bias array<float>""",
    "forest_trees": """
        tree_id bigint, class_codes array<int>,
        nodes array<struct<feature: int, threshold: double, left_child: int, right_child: int,
                           weights: array<double>>>""",
    "model_weights": "tensor string, shape array<int>, weights array<float>",
}

# About 75 MB of pixel data at 224 x 224.
IMAGES_PER_FILE = 500

PACKED_PIXELS = "packed_pixels"

# Readers hold a whole row group in memory, so image tables use small row groups.
IMAGE_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.row.count.limit": "64",
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary#pixels": "false",
    "parquet.column.statistics.enabled#pixels": "false",
    f"parquet.enable.dictionary#{PACKED_PIXELS}": "false",
    f"parquet.column.statistics.enabled#{PACKED_PIXELS}": "false",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder using the schema of the standard table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the standard table `name` from `data_dir`."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_committed_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table with `read_with_schema`, raising if it is missing or its write did not complete."""
    if not files.is_write_complete(spark, path):
        raise FileNotFoundError(f"{path} is missing or incomplete")
    return read_with_schema(spark, path, name)


def get_write_options(df: DataFrame) -> dict[str, str]:
    """Return Parquet write options for `df`. The `_SUCCESS` marker is always enabled because readers rely on it."""
    base_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    return (
        base_options | IMAGE_TABLE_OPTIONS
        if {"pixels", PACKED_PIXELS} & set(df.columns)
        else base_options
    )


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").options(**get_write_options(df)).partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
