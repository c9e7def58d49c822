"""Encoding of sample columns as model features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    posexplode,
    struct,
    when,
)

from fieldfuse.functions.numeric import any_of
from fieldfuse.runtime import checkpoint_to_shared_dir, collect_small_table
from fieldfuse.vocabulary import CATEGORY_KINDS, SAMPLE_KINDS, OnUnknown, Vocabulary

CLASS_CODE = "disease_class_idx"
CODE_COLUMNS = {
    "label": CLASS_CODE,
    "soil_type": "soil_type_encoded",
    "season": "season_encoded",
    "region": "region_encoded",
}

# Climate features, in model input order.
READINGS = ("avg_temperature_c", "humidity_pct", "rainfall_mm", "soil_ph")
CATEGORY_CODES = ("soil_type_encoded", "season_encoded", "region_encoded")
FEATURES = (*READINGS, *CATEGORY_CODES)

ONE_HOT_COLUMNS = ("season", "region", "soil_type")
MAX_INDICATORS = 10_000


def ordinal_encode(
    df: DataFrame, vocabulary: Vocabulary, on_unknown: OnUnknown = "null"
) -> DataFrame:
    """Add the vocabulary code for each categorical column present in `df`."""
    return df.withColumns(
        {
            code_col: vocabulary.encode(SAMPLE_KINDS[name], name, on_unknown)
            for name, code_col in CODE_COLUMNS.items()
            if name in df.columns
        }
    )


def encode_categories(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode soil, season and region like `ordinal_encode`, skipping the class label."""
    category_cols = (name for name in CATEGORY_KINDS if name in df.columns)
    return df.withColumns(
        {
            CODE_COLUMNS[name]: vocabulary.encode(CATEGORY_KINDS[name], name)
            for name in category_cols
        }
    )


def one_hot_observed(df: DataFrame) -> DataFrame:
    """Add a boolean column such as `region_North Vale` per observed season, region and soil, in code point order.

    Column names use the values verbatim, so two may differ only in case. Nulls set no indicator. No vocabulary is
    needed, but the output schema depends on the data. Fails if there are more than `MAX_INDICATORS` indicators.
    """
    columns = [name for name in ONE_HOT_COLUMNS if name in df.columns]
    string_cols = [col(name).cast("string") for name in columns]
    observed_df = (
        df.select(posexplode(array(*string_cols)).alias("place", "value"))
        .dropna()
        .distinct()
    )
    categories = collect_small_table(
        checkpoint_to_shared_dir(observed_df),
        "the list of category values",
        MAX_INDICATORS,
    ).to_pydict()
    indicators = [
        string_cols[index]
        .eqNullSafe(value)
        .alias(f"{SAMPLE_KINDS[columns[index]]}_{value}")
        for index, value in sorted(zip(categories["place"], categories["value"]))
    ]
    return df.select("*", *indicators)


def one_hot_encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a boolean column such as `region_north_vale` per season, region and soil term, sorted within each kind.

    The columns come from the vocabulary, so they are the same for every table. Unknown values set no indicator.
    """
    indicators = []
    for column in ONE_HOT_COLUMNS:
        kind = SAMPLE_KINDS[column]
        name_term_pairs = sorted(
            (f"{kind}_{term}".lower().replace(" ", "_"), term)
            for term in vocabulary.terms[kind]
        )
        indicators += [
            col(column).eqNullSafe(term).alias(name) for name, term in name_term_pairs
        ]
    return df.select("*", *indicators)


def present_features(df: DataFrame, features: Sequence[str] = FEATURES) -> list[str]:
    """Return the `features` present in `df`, preserving their order."""
    feature_cols = [name for name in features if name in df.columns]
    if not feature_cols:
        raise ValueError(f"the table has none of the features {list(features)}")
    return feature_cols


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Assemble the available feature columns, unscaled, into a `features` array column."""
    return df.withColumn(
        "features", array(*present_features(df, features)).cast("array<double>")
    )


def class_weights(df: DataFrame, class_col: str) -> DataFrame:
    """Compute the count `n` and balanced `weight` per observed class code, so every class has equal total weight."""
    counts_df = (
        df.filter(col(class_col).isNotNull())
        .groupBy(class_col)
        .agg(count("*").alias("n"))
    )
    summary_df = counts_df.agg(
        collect_list(struct(class_col, "n")).alias("classes"),
        avg("n").alias("even_share"),
    )
    classes_df = summary_df.select(inline("classes"), "even_share")
    return classes_df.select(
        class_col, "n", (col("even_share") / col("n")).alias("weight")
    )


def count_unknown_categories(
    df: DataFrame, vocabulary: Vocabulary, id_col: str | None = None
) -> DataFrame:
    """Compute the row count `n` and `share` for each out-of-vocabulary (`kind`, `value`) pair.

    If the table has duplicate rows, pass `id_col` to count distinct IDs instead.
    """
    kinds = {name: kind for name, kind in SAMPLE_KINDS.items() if name in df.columns}
    is_unknown = {name: vocabulary.rejects(kind, name) for name, kind in kinds.items()}
    id_cols, count_expr = (
        ([id_col], count_distinct(id_col)) if id_col else ([], count("*"))
    )
    values_df = df.filter(any_of(is_unknown.values())).select(
        *id_cols,
        *(
            when(is_unknown[name], col(name)).alias(kind)
            for name, kind in kinds.items()
        ),
    )
    unknown_df = values_df.unpivot(
        id_cols, list(kinds.values()), "kind", "value"
    ).filter(col("value").isNotNull())
    counts_df = unknown_df.groupBy("kind", "value").agg(count_expr.alias("n"))
    return counts_df.withColumn("share", col("n") / df.agg(count_expr).scalar())
