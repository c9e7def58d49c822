"""Conversion of a raw CSV of samples into a training-ready CSV, without an explicit schema.

{output_dir}/dataset_ml/   the samples with category codes and a one-hot column for each observed value
             columns/      a profile of each column, as read back from dataset_ml
"""

from pyspark.sql import DataFrame, SparkSession

from fieldfuse.operators.encoding import encode_categories, one_hot_observed
from fieldfuse.operators.profiles import describe_columns
from fieldfuse.sources import files
from fieldfuse.sources.tables import write_table
from fieldfuse.sources.text import read_csv, write_csv
from fieldfuse.vocabulary import Vocabulary


def encode_csv(
    spark: SparkSession, path: str, vocabulary: Vocabulary, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Encode the CSV file or directory at `path` into `output_dir`, overwriting any previous output.

    Returns the encoded table, read back with an inferred schema, and its column profile.
    """
    output_path = f"{output_dir}/dataset_ml"
    if f"{files.qualify_path(spark, path)}/".startswith(
        f"{files.qualify_path(spark, output_path)}/"
    ):
        raise ValueError(f"the result would replace its own input, {path}")
    write_csv(
        one_hot_observed(encode_categories(read_csv(spark, path), vocabulary)),
        output_path,
    )
    encoded = read_csv(spark, files.escape_glob(output_path))
    return encoded, write_table(describe_columns(encoded), f"{output_dir}/columns")
