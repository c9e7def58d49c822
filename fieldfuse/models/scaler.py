"""Feature standardisation using training set statistics."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, posexplode

from fieldfuse.functions.numeric import finite_or
from fieldfuse.models.matrices import Tensors
from fieldfuse.operators.encoding import FEATURES, present_features
from fieldfuse.runtime import create_local_df
from fieldfuse.sources import files

SCALED = "scaled"

# A double is an integer mantissa of at most 56 bits times a power of two. Products of mantissa halves fit in 64 bits.
HALF_BITS = 28
MIN_EXPONENT = -1074


@dataclass(frozen=True)
class Scaler:
    """Standard scaler with a mean and scale per feature, in model input order.

    If fitted on an empty DataFrame, the statistics are None and every scaled value is null.
    """

    features: Sequence[str]
    means: Sequence[float | None]
    scales: Sequence[float | None]
    n_rows: int | None = None

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> "Scaler":
        """Fit the scaler in a single pass over the `features` present in `df`.

        The scale is the population standard deviation (MLlib uses the sample standard deviation), or 1 for a constant
        feature. Non-finite values are ignored. Sums are exact, so the statistics are bit-identical regardless of
        row order, and outliers cannot cause overflow.
        """
        feature_cols = present_features(df, features)
        n_rows = 0
        moments = [[0, 0, 0] for _ in feature_cols]
        for (
            index,
            exponent,
            n_total,
            n_finite,
            mantissa_sum,
            high,
            cross,
            low,
        ) in _exact_sums(df, feature_cols).collect():
            n_rows += n_total * (index == 0)
            if n_finite:
                unit = Fraction(2) ** exponent
                sum_squares = (
                    ((int(high) << HALF_BITS) + 2 * int(cross)) << HALF_BITS
                ) + int(low)
                moments[index] = [
                    a + b
                    for a, b in zip(
                        moments[index],
                        (n_finite, int(mantissa_sum) * unit, sum_squares * unit**2),
                    )
                ]
        means, scales = zip(*(_mean_and_scale(*sums) for sums in moments))
        return cls(feature_cols, list(means), list(scales), n_rows)

    @classmethod
    def from_tensors(
        cls, tensors: Tensors, features: Sequence[str] = FEATURES
    ) -> "Scaler":
        for name in ("scaler.mean", "scaler.scale"):
            if name not in tensors or tensors[name].shape != (len(features),):
                raise ValueError(
                    f"the weights need a tensor {name} with one value per feature"
                )
        return cls(
            list(features),
            tensors["scaler.mean"].tolist(),
            tensors["scaler.scale"].tolist(),
        )

    def columns(self) -> list[Column]:
        statistics = zip(self.features, self.means, self.scales, strict=True)
        return [(col(name) - mean) / scale for name, mean, scale in statistics]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `scaled`, the array of standardised features."""
        return df.withColumn(SCALED, array(*self.columns()))

    def to_table(self, spark: SparkSession) -> DataFrame:
        records = (
            {
                "feature": name,
                "position": position,
                "n": self.n_rows,
                "mean": mean,
                "scale": scale,
            }
            for position, (name, mean, scale) in enumerate(
                zip(self.features, self.means, self.scales)
            )
        )
        return create_local_df(
            spark,
            records,
            "feature string, position int, n bigint, mean double, scale double",
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        files.write_document(spark, f"{model_dir}/scaler.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Scaler":
        return cls(**files.read_json_document(spark, f"{model_dir}/scaler.json"))


def _exact_sums(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Aggregate counts, mantissa sums and sums of products of mantissa halves by feature and binary exponent."""
    values_df = df.select(
        posexplode(array(*map(finite_or, features)).cast("array<double>")).alias(
            "feature", "x"
        )
    )
    decomposed_df = values_df.selectExpr(
        "feature",
        f"greatest(floor(log2(abs(x))) - {2 * HALF_BITS - 2}, {MIN_EXPONENT}) AS exponent",
        "bigint(x / pow(2, exponent)) AS mantissa",
        f"shiftright(mantissa, {HALF_BITS}) AS high",
        f"mantissa & {2**HALF_BITS - 1} AS low",
    )
    sums = (
        F.sum(expr(term).cast("decimal(28)"))
        for term in ("mantissa", "high * high", "high * low", "low * low")
    )
    return decomposed_df.groupBy("feature", "exponent").agg(
        count("*"), count("mantissa"), *sums
    )


def _mean_and_scale(
    n: int, total: Fraction, sum_squares: Fraction
) -> tuple[float | None, float | None]:
    if not n:
        return None, None
    variance = sum_squares / n - (total / n) ** 2
    return (
        float(total / n),
        float((Decimal(variance.numerator) / variance.denominator).sqrt()) or 1.0,
    )
