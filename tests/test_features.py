import numpy as np
import pytest
from pyspark.sql.functions import lit, regexp_replace, size

from fieldfuse.inputs import Inputs
from fieldfuse.models.examples import tensor_examples
from fieldfuse.models.scaler import Scaler
from fieldfuse.operators.encoding import ordinal_encode
from fieldfuse.operators.lookups import attach_priors, flatten_lookup
from fieldfuse.operators.sampling import stratified_split
from fieldfuse.queries import features, samples
from fieldfuse.vocabulary import Vocabulary
from tests import brute_force
from tests.helpers import load, whole_images


def test_ordinal_encode_applies_on_unknown_policy(spark):
    vocabulary = Vocabulary({"season": ["Wet", "Dry"]})
    df = spark.createDataFrame([("Dry",), ("dry",), (None,)], "season string")

    def encode_seasons(on_unknown):
        return [
            row.season_encoded
            for row in ordinal_encode(df, vocabulary, on_unknown).collect()
        ]

    assert encode_seasons("null") == [1, None, None]
    assert encode_seasons("first") == [1, 0, 0]
    with pytest.raises(Exception, match="unknown season"):
        encode_seasons("error")


def test_vocabulary_rejects_non_contiguous_codes(spark):
    df = spark.createDataFrame(
        [("a", "class", 0), ("b", "class", 2)], "term string, kind string, code int"
    )
    with pytest.raises(ValueError, match="count up from 0"):
        Vocabulary.from_table(df)


def test_one_hot_columns_match_vocabulary(spark, odd_dir, vocabulary):
    expected = [
        (f"{kind}_{term.lower().replace(' ', '_')}", column, term)
        for kind, column in (
            ("season", "season"),
            ("region", "region"),
            ("soil", "soil_type"),
        )
        for term in sorted(vocabulary.terms[kind])
    ]
    encoded_df = features.one_hot_encode(spark, odd_dir)
    assert encoded_df.columns == [
        "sample_id",
        "season",
        "region",
        "soil_type",
        *(name for name, _, _ in expected),
    ]
    rows = encoded_df.collect()
    assert len(rows) == len(load(odd_dir, "leaf_samples"))
    assert all(
        row[name] is (row[column] == term)
        for row in rows
        for name, column, term in expected
    )


def test_scaler_uses_population_stddev_and_skips_missing_features(spark, folder):
    df = spark.createDataFrame(
        [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "b double, a double"
    )
    scaler = Scaler.fit(df, ["a", "absent", "b"])
    assert scaler.features == ["a", "b"]
    assert scaler.means == pytest.approx([0.1, 2.0])
    assert scaler.scales == pytest.approx([1.0, (2 / 3) ** 0.5])
    scaler.save(spark, folder)
    assert Scaler.load(spark, folder) == scaler
    assert Scaler.fit(df.limit(0), ["a"]).transform(df).first().scaled == [None]


def test_scaler_is_fit_on_training_split_only(spark, small_dir):
    rows = features.split_and_standardize(spark, small_dir).collect()
    train = np.array([row[3:] for row in rows if row.split == "train"])
    assert train.mean(axis=0) == pytest.approx(np.zeros(7), abs=1e-9)
    assert train.std(axis=0) == pytest.approx(np.ones(7))
    assert np.abs(np.mean([row[3:] for row in rows], axis=0)).max() > 1e-3


def test_only_training_examples_are_augmented(spark, tiny_dir):
    images = whole_images(tiny_dir)
    samples_by_id = {row["sample_id"]: row for row in load(tiny_dir, "leaf_samples")}
    examples = features.training_examples(spark, tiny_dir).collect()
    train = [row.climate for row in examples if row.split == "train"]
    assert np.mean(train, axis=0) == pytest.approx(np.zeros(7), abs=1e-9)
    for row in examples:
        view = brute_force.normalize(
            brute_force.center_crop(images[samples_by_id[row.sample_id]["image_path"]])[
                1
            ]
        )
        is_unaugmented = np.allclose(
            [row.mean_r, row.mean_g, row.mean_b], view.mean(axis=(0, 1)), atol=1e-3
        )
        assert is_unaugmented == (row.split != "train")
        assert (row.n_values, row.prob) == (
            150528,
            samples_by_id[row.sample_id]["disease_probability"],
        )


def test_examples_include_full_image_tensor(spark, tiny_dir, model):
    inputs = Inputs(spark, tiny_dir)
    examples_df = tensor_examples(
        stratified_split(inputs.complete_samples()),
        inputs.images(),
        model.climate.scaler,
    )
    assert {row[0] for row in examples_df.select(size("tensor")).collect()} == {
        3 * 224 * 224
    }


def test_missing_prior_raises_in_strict_join_and_flatten_lookup(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    priors_df = inputs.table("risk_priors")
    assert (
        attach_priors(inputs.complete_samples(), priors_df, strict=True).count()
        == inputs.complete_samples().count()
    )
    with pytest.raises(Exception, match="no prior for"):
        attach_priors(inputs.samples(), priors_df, strict=True).count()
    for incomplete_risk in (
        regexp_replace("base_risk", "Winter", "Monsoon"),
        lit("{}"),
    ):
        with pytest.raises(ValueError, match="lacks a prior"):
            flatten_lookup(
                inputs.table("climate_profiles"),
                priors_df.withColumn("base_risk", incomplete_risk),
            )


def assert_standard_normal(values):
    tolerance = 4 / len(values) ** 0.5
    assert abs(np.mean(values)) < tolerance and abs(np.std(values) - 1) < tolerance


def test_profile_noise_is_independent_and_normally_distributed(spark, large_dir):
    profiles = {
        (row["region"], p["season"]): p
        for row in load(large_dir, "climate_profiles")
        for p in row["seasons"]
    }
    rows = samples.profile_noise(spark, large_dir).collect()
    t, ts, h, hs, r, ph = np.array(
        [
            [
                profiles[row.region, row.season][field]
                for field in ("t", "ts", "h", "hs", "r", "ph")
            ]
            for row in rows
        ]
    ).T
    z_scores = []
    for column, mean, stddev, low, high, decimals in (
        ("avg_temperature_c", t, ts, -np.inf, np.inf, 1),
        ("humidity_pct", h, hs, 10, 99, 1),
        ("rainfall_mm", r, np.maximum(0.3 * r, 1), 0, 250, 1),
        ("soil_ph", ph, 0.2, 5, 9.5, 2),
    ):
        values = np.array([row[column] for row in rows])
        assert (
            low <= values.min()
            and values.max() <= high
            and (values == values.round(decimals)).all()
        )
        z_scores.append((values - mean) / stddev)
        assert_standard_normal(
            z_scores[-1][(mean - 3 * stddev > low) & (mean + 3 * stddev < high)]
        )
    assert np.abs(np.corrcoef(z_scores) - np.eye(4)).max() < 0.07


def test_risk_targets_are_normally_distributed_around_prior(spark, large_dir):
    rows = samples.risk_jitter(spark, large_dir).collect()
    assert all(0.01 <= row.disease_probability <= 0.97 for row in rows)
    assert all(row.disease_label == (row.disease_probability >= 0.45) for row in rows)
    assert_standard_normal(
        [
            (row[2] - row.base_risk) / 0.07
            for row in rows
            if 0.3 <= row.base_risk <= 0.68
        ]
    )
