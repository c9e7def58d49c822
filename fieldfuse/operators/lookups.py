"""Climate profiles and risk priors as flat lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    explode,
    format_string,
    from_json,
    inline,
    lit,
)

from fieldfuse.operators.joins import broadcast_if_small

PROFILE_KEY = ["region", "season"]
PRIOR_KEY = ["label", "region", "season"]
PRIOR_DOCUMENT_SCHEMA = "map<string, map<string, double>>"


def flatten_profiles(climate_profiles: DataFrame) -> DataFrame:
    """Return a row per region and season: means `t`, `h`, `r`, `ph`, standard deviations `ts`, `hs`, and `soil`."""
    return climate_profiles.select("region", inline("seasons"))


def flatten_priors(risk_priors: DataFrame) -> DataFrame:
    """Return one row per label, region and season, with its `crop` and `base_risk`."""
    risk_map = from_json("base_risk", PRIOR_DOCUMENT_SCHEMA, {"mode": "FAILFAST"})
    regions_df = risk_priors.select(
        "label", "crop", explode(risk_map).alias("region", "seasons")
    )
    priors_df = regions_df.select(
        "label", "crop", "region", explode("seasons").alias("season", "base_risk")
    )
    return priors_df.filter(col("base_risk").isNotNull()).select(
        *PRIOR_KEY, "crop", "base_risk"
    )


def flatten_lookup(climate_profiles: DataFrame, risk_priors: DataFrame) -> DataFrame:
    """Join priors to profiles on region and season. Raises ValueError if a class lacks a prior for any profile."""
    profiles_df = flatten_profiles(climate_profiles)
    priors_df = flatten_priors(risk_priors)
    matched_df = priors_df.join(profiles_df, PROFILE_KEY, "left_semi").select(
        "label", lit(1).alias("n")
    )
    coverage_df = (
        matched_df.unionByName(risk_priors.select("label", lit(0).alias("n")))
        .groupBy("label")
        .sum("n")
    )
    incomplete_class = coverage_df.filter(
        col("sum(n)") < profiles_df.agg(count("*")).scalar()
    ).first()
    if incomplete_class:
        raise ValueError(
            f"class {incomplete_class.label} lacks a prior for some region and season"
        )
    lookup_df = priors_df.join(broadcast_if_small(profiles_df), PROFILE_KEY, "left")
    return lookup_df.select(*priors_df.columns, *profiles_df.drop(*PROFILE_KEY).columns)


def attach_profiles(
    samples: DataFrame, climate_profiles: DataFrame, how: str = "left"
) -> DataFrame:
    """Join samples to their climate profiles on region and season."""
    return samples.join(
        broadcast_if_small(flatten_profiles(climate_profiles)), PROFILE_KEY, how
    )


def attach_priors(
    samples: DataFrame, risk_priors: DataFrame, how: str = "left", strict: bool = False
) -> DataFrame:
    """Add each sample's `base_risk` and `has_prior`. With `strict`, a sample without a prior fails the job."""
    priors_df = broadcast_if_small(flatten_priors(risk_priors).drop("crop"))
    joined_df = samples.join(priors_df, PRIOR_KEY, how).withColumn(
        "has_prior", col("base_risk").isNotNull()
    )
    if strict:
        message = format_string("no prior for %s in %s, %s", *PRIOR_KEY)
        return joined_df.filter(assert_true(col("has_prior"), message).isNull())
    return joined_df
