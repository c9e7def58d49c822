"""Tests comparing the saved model on Spark with a row-by-row reference implementation."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from fieldfuse.images.augmentation import augment_images
from fieldfuse.inputs import Inputs
from fieldfuse.models.disease import DiseaseModel, climate_folder
from fieldfuse.models.network import Network
from fieldfuse.queries import samples
from fieldfuse.sources.decoding import decode_photos
from tests import brute_force
from tests.helpers import collect_by_key, load, row_to_image, run_sql, whole_images


def close(expected):
    return pytest.approx(expected, abs=2e-3)


@pytest.fixture(scope="module")
def direct(odd_dir):
    return brute_force.StoredModel(odd_dir)


@pytest.fixture(scope="module")
def embeddings(odd_dir, direct):
    return {
        path: direct.embedding(image) for path, image in whole_images(odd_dir).items()
    }


@pytest.fixture(scope="module")
def expected(odd_dir, direct, embeddings):
    """Return the reference model's intermediate and final outputs for each valid sample."""
    invalid_ids = {row[0] for row in run_sql(odd_dir, samples.SAMPLE_VALIDATION_SQL)[1]}
    results = {}
    for row in (
        SimpleNamespace(**row)
        for row in load(odd_dir, "leaf_samples")
        if row["sample_id"] not in invalid_ids
    ):
        readings = row.avg_temperature_c, row.humidity_pct, row.rainfall_mm, row.soil_ph
        row.forest = direct.probabilities(
            readings, row.soil_type, row.season, row.region
        )
        row.fused = np.concatenate([embeddings[row.image_path], row.forest])
        row.logits, row.risk = direct.heads(row.fused)
        row.y_true, row.y_pred = direct.codes["class", row.label], row.logits.argmax()
        results[row.sample_id] = row
    return results


@pytest.fixture(scope="module")
def expected_answers(spark, odd_dir, direct):
    """Return each request with its expected status, plus logits and risk when the status is ok."""
    photos = collect_by_key(
        "path", decode_photos(Inputs(spark, odd_dir).photos()).dropna()
    )
    embeddings = {
        path: direct.embedding(row_to_image(row)) for path, row in photos.items()
    }
    requests = {
        row["request_id"]: SimpleNamespace(**row)
        for row in load(odd_dir, "diagnosis_requests")
    }
    for row in requests.values():
        readings = np.array(
            [row.temperature, row.humidity, row.rainfall, row.soil_ph], float
        )
        readings = np.where(np.isfinite(readings), readings, [np.nan, np.nan, 10, 7.5])
        if row.image_path is None or np.isnan(readings).any():
            row.status = "incomplete"
        elif row.image_path not in photos:
            row.status = "no_image"
        else:
            forest_probs = direct.probabilities(
                readings, row.soil_type, row.season, row.region
            )
            row.status, (row.logits, row.risk) = "ok", direct.heads(
                np.append(embeddings[row.image_path], forest_probs)
            )
    return requests


def test_backbone_features_from_weights_match_onnx(model):
    tensor = np.random.default_rng(0).normal(size=(3, 224, 224)).astype(np.float32)
    assert replace(model.backbone, onnx=None).features(tensor) == close(
        model.backbone.features(tensor)
    )


def test_save_overwrites_previous_model_and_load_rejects_partial_saves(
    spark, model, folder
):
    pruned_climate = replace(model.climate, forest=model.climate.forest.cut(10, 3))
    new_model = replace(
        model, climate=pruned_climate, network=Network.fresh(512, 8, seed=1)
    )
    model.save(spark, folder)
    new_model.save(spark, folder)
    assert (
        DiseaseModel.load(spark, folder).fingerprint()
        == new_model.fingerprint()
        != model.fingerprint()
    )

    model.climate.save(spark, climate_folder(folder))
    with pytest.raises(FileNotFoundError, match="different saves"):
        DiseaseModel.load(spark, folder)
    for artifact in (
        "network/_SUCCESS",
        "backbone/_SUCCESS",
        "climate/scaler.json",
        "model.json",
    ):
        model.save(spark, folder)
        Path(folder, artifact).unlink()
        with pytest.raises(FileNotFoundError, match="missing"):
            DiseaseModel.load(spark, folder)
