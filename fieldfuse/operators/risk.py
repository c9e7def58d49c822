"""Aggregations over the risk target of a sample table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, posexplode, when

from fieldfuse.functions.numeric import finite_or, is_finite
from fieldfuse.operators.lookups import PRIOR_KEY, attach_priors, flatten_priors
from fieldfuse.vocabulary import Vocabulary

RISK_COLUMN = "disease_probability"
RISK_THRESHOLD = 0.45
SEASONS = ("Spring", "Summer", "Autumn", "Winter")


def disease_label(
    probability_col: str = RISK_COLUMN, threshold: float = RISK_THRESHOLD
) -> Column:
    """Return 1 at or above the threshold, 0 below it, and null if the probability is not finite."""
    return (finite_or(probability_col) >= threshold).cast("int")


def label_balance(samples: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Return the count `n`, `share` and `rank` of each observed binary label. Label 0 ranks first on a tie."""
    label = disease_label(threshold=threshold)
    counts = samples.agg(
        count_if(label == 0).alias("negative"), count_if(label == 1).alias("positive")
    )
    negative = col("negative")
    positive = col("positive")
    label_counts = counts.select(
        "*", posexplode(array(negative, positive)).alias("disease_label", "n")
    )
    is_majority = col("disease_label") == (positive > negative).cast("int")
    return label_counts.filter(col("n") > 0).select(
        "disease_label",
        "n",
        (col("n") / (negative + positive)).alias("share"),
        when(is_majority, 1).otherwise(2).alias("rank"),
    )


def risk_pivot(samples: DataFrame, seasons: Sequence[str] = SEASONS) -> DataFrame:
    """Pivot mean risk to one row per region and one lower-case column per season, null where there are no samples."""
    season = col("season")
    valid_samples = samples.filter(
        col("region").isNotNull() & season.isin(*seasons) & is_finite(RISK_COLUMN)
    )
    # Conditional aggregation needs one shuffle, whereas `pivot` would need two.
    means = (
        avg(when(season == name, col(RISK_COLUMN))).alias(name.lower())
        for name in seasons
    )
    return valid_samples.groupBy("region").agg(*means)


def regional_risk(samples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the sample count `n`, `n_positive` and `mean_risk` per known region and season. Supports streaming."""
    in_vocabulary = vocabulary.knows("region", "region") & vocabulary.knows(
        "season", "season"
    )
    return (
        samples.filter(in_vocabulary & is_finite(RISK_COLUMN))
        .groupBy("region", "season")
        .agg(
            count("*").alias("n"),
            F.sum(disease_label()).alias("n_positive"),
            avg(RISK_COLUMN).alias("mean_risk"),
        )
    )


def compare_risk_to_prior(samples: DataFrame, risk_priors: DataFrame) -> DataFrame:
    """Join each prior to the risk observed in its samples. Priors without samples have `n` = 0."""
    matched = attach_priors(
        samples.filter(is_finite(RISK_COLUMN)), risk_priors, how="inner"
    )
    observed = matched.groupBy(PRIOR_KEY).agg(
        count("*").alias("n"),
        avg(RISK_COLUMN).alias("mean_risk"),
        avg(disease_label()).alias("positive_share"),
        avg(F.abs(col(RISK_COLUMN) - col("base_risk"))).alias("mean_abs_gap"),
    )
    return (
        flatten_priors(risk_priors)
        .drop("crop")
        .join(observed, PRIOR_KEY, "left")
        .fillna({"n": 0})
    )
