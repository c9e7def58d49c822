"""Validation of training samples and reporting of data quality problems.

A sample is complete if its terms are in the vocabulary and its numeric values are finite. It is usable if it also
has a valid image. Climate columns are optional; only those present in the table are validated.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    isnull,
    when,
)

from fieldfuse.functions.numeric import all_of, is_finite
from fieldfuse.images.table import is_whole
from fieldfuse.operators.encoding import READINGS, ordinal_encode
from fieldfuse.operators.joins import join_lookup
from fieldfuse.operators.risk import RISK_COLUMN
from fieldfuse.vocabulary import SAMPLE_KINDS, Vocabulary

NUMERIC_COLUMNS = (*READINGS, RISK_COLUMN)
REQUIRED_COLUMNS = ("label", RISK_COLUMN)


def complete_samples(samples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the complete samples with their class and category codes."""
    in_vocab = all_of(
        vocabulary.knows(SAMPLE_KINDS[name], name)
        for name in _columns_to_validate(samples, SAMPLE_KINDS)
    )
    return ordinal_encode(
        samples.filter(
            in_vocab
            & all_of(map(is_finite, _columns_to_validate(samples, NUMERIC_COLUMNS)))
        ),
        vocabulary,
    )


def usable_samples(
    samples: DataFrame, images: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the usable samples with their class and category codes."""
    valid_paths = images.filter(is_whole()).select("image_path")
    return join_lookup(
        complete_samples(samples, vocabulary),
        valid_paths,
        "image_path",
        "sample_id",
        "left_semi",
    )


def find_problems(
    samples: DataFrame, images: DataFrame, vocabulary: Vocabulary, strict: bool = False
) -> DataFrame:
    """Add `problems`, an array of (field, problem) structs that is empty if and only if the sample is usable.

    With `strict`, a sample without a valid image fails the job instead.
    """
    joined = join_lookup(
        samples, _image_states(images), "image_path", "sample_id", "left"
    )
    is_valid = col("whole")
    if strict:
        message = format_string(
            "sample %s has no whole image at %s", "sample_id", "image_path"
        )
        joined = joined.filter(assert_true(is_valid, message).isNull())

    problems = concat(
        *(
            _first_problem(name, missing=~is_finite(name))
            for name in _columns_to_validate(samples, NUMERIC_COLUMNS)
        ),
        *(
            _first_problem(
                name,
                missing=isnull(name),
                unknown=vocabulary.rejects(SAMPLE_KINDS[name], name),
            )
            for name in _columns_to_validate(samples, SAMPLE_KINDS)
        ),
        _first_problem(
            "image_path",
            missing=isnull("image_path"),
            no_image=is_valid.isNull(),
            broken_image=~is_valid,
        ),
    )
    return joined.select(*samples.columns, problems.alias("problems"))


def audit_images(samples: DataFrame, images: DataFrame) -> DataFrame:
    """Return one row per image path that is `missing`, `broken`, `unused` or `reused`, with its `n_samples`."""
    counts = (
        samples.filter(col("image_path").isNotNull())
        .groupBy("image_path")
        .agg(count("*").alias("n_samples"))
    )
    paths = counts.join(_image_states(images), "image_path", "full").fillna(
        {"n_samples": 0}
    )
    finding = (
        when(col("whole").isNull(), "missing")
        .when(~col("whole"), "broken")
        .when(col("n_samples") == 0, "unused")
        .when(col("n_samples") > 1, "reused")
    )
    return paths.select("image_path", "n_samples", finding.alias("finding")).filter(
        col("finding").isNotNull()
    )


def _columns_to_validate(samples: DataFrame, column_names: Iterable[str]) -> list[str]:
    return [
        name
        for name in column_names
        if name in REQUIRED_COLUMNS or name in samples.columns
    ]


def _image_states(images: DataFrame) -> DataFrame:
    """Project each image to its path and a validity flag at scan time, to keep pixel data out of joins."""
    return images.select("image_path", is_whole().alias("whole"))


def _first_problem(field: str, **conditions: Column) -> Column:
    """Return an array with the (field, problem) struct of the first true condition, or an empty array."""
    entries = (
        when(
            condition,
            expr(f"array(struct('{field}' AS field, '{problem}' AS problem))"),
        )
        for problem, condition in conditions.items()
    )
    return coalesce(*entries, array())
