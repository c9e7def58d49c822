"""Seeded Gaussian sampling of readings from climate profiles and soft targets from risk priors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from fieldfuse.functions.draws import DEFAULT_SEED, RandomDraws
from fieldfuse.functions.numeric import clip, round_to
from fieldfuse.operators.risk import RISK_THRESHOLD, disease_label

# Sampled values are clipped to these plausible ranges.
HUMIDITY_RANGE = (10.0, 99.0)
RAINFALL_RANGE = (0.0, 250.0)
PH_RANGE = (5.0, 9.5)
RISK_RANGE = (0.01, 0.97)

# Standard deviations not provided by the profiles. Rainfall uses a fraction of its mean, with a lower bound.
RAINFALL_STDDEV_RATIO = 0.3
MIN_RAINFALL_STDDEV = 1.0
PH_STDDEV = 0.2
RISK_STDDEV = 0.07


def sample_readings(df: DataFrame, key_col: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample the four climate readings from each row's profile columns (`t`, `ts`, `h`, `hs`, `r`, `ph`)."""
    draws = RandomDraws(seed, key_col)
    rainfall_stddev = greatest(
        col("r") * RAINFALL_STDDEV_RATIO, lit(MIN_RAINFALL_STDDEV)
    )
    return df.withColumns(
        {
            "avg_temperature_c": round_to(
                _add_gaussian_noise(draws, "t", col("ts")), 1
            ),
            "humidity_pct": round_to(
                clip(_add_gaussian_noise(draws, "h", col("hs")), *HUMIDITY_RANGE), 1
            ),
            "rainfall_mm": round_to(
                clip(_add_gaussian_noise(draws, "r", rainfall_stddev), *RAINFALL_RANGE),
                1,
            ),
            "soil_ph": round_to(
                clip(_add_gaussian_noise(draws, "ph", PH_STDDEV), *PH_RANGE), 2
            ),
        }
    )


def sample_risk(
    df: DataFrame,
    key_col: str,
    seed: int = DEFAULT_SEED,
    stddev: float = RISK_STDDEV,
    threshold: float = RISK_THRESHOLD,
) -> DataFrame:
    """Sample `disease_probability` around `base_risk` and derive `disease_label` from the rounded value."""
    probability = round_to(
        clip(
            _add_gaussian_noise(RandomDraws(seed, key_col), "base_risk", stddev),
            *RISK_RANGE
        ),
        4,
    )
    sampled_df = df.withColumn("disease_probability", probability)
    return sampled_df.withColumn("disease_label", disease_label(threshold=threshold))


def _add_gaussian_noise(
    draws: RandomDraws, mean_col: str, stddev: Column | float
) -> Column:
    return col(mean_col) + draws.normal(mean_col) * stddev
