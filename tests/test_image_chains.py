"""Tests for image chains, which are saved with the model so any job can load it from its directory alone."""

import itertools
import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from fieldfuse.images import steps
from fieldfuse.images.chains import ImageChain
from fieldfuse.images.views import (
    DEFAULT_IMAGE_SETTINGS,
    ImageSettings,
    resize_images,
    with_center_crop_params,
)
from fieldfuse.models.disease import DiseaseModel
from fieldfuse.queries import archive
from fieldfuse.sources.decoding import decode_photos
from tests.helpers import load, noise_image, png


@steps.image_step
def dim(image, row, divisor=2):
    return image // divisor


def test_chain_round_trips_through_json_with_all_parameters():
    chain = ImageChain().then(dim).then("stretch_contrast", high=100)
    image = np.arange(12).reshape(3, 2, 2)
    assert chain.describe() == [
        {"step": f"{__name__}:dim", "parameters": {"divisor": 2}},
        {"step": "stretch_contrast", "parameters": {"low": 0, "high": 100}},
    ]
    assert ImageChain.parse(json.loads(json.dumps(chain.describe()))) == chain
    assert np.array_equal(chain(image, {}), image // 2 * 20)


@pytest.mark.parametrize(
    "step",
    [
        "os:system",
        "center_window",
        "unknown",
        steps.image_step(lambda image, row: image),
    ],
)
def test_chain_rejects_undecorated_unknown_and_anonymous_steps(step):
    with pytest.raises(ValueError, match="not an image step"):
        ImageChain().then(step)


def test_center_window_matches_spark_crop_params(spark):
    sizes_df = spark.createDataFrame(
        itertools.product((1, 17, 256, 257, 259), (3, 256, 401)),
        "height int, width int",
    )
    for row in with_center_crop_params(sizes_df, DEFAULT_IMAGE_SETTINGS).collect():
        assert (
            steps.center_window(np.empty((3, *row[:2])), 224, 256).items()
            <= row.asDict().items()
        )


def test_request_photos_use_same_preprocessing_as_training(spark, model, folder):
    replace(
        model,
        image_settings=ImageSettings(preparation=ImageChain().then("resize", size=32)),
    ).save(spark, folder)
    photo_df = spark.createDataFrame(
        [("strip", png(noise_image(20, 90)))], "image_path string, content binary"
    )
    loaded = DiseaseModel.load(spark, folder)
    resized_df = resize_images(decode_photos(photo_df, "image_path"), 32)
    assert (
        loaded.embed_photos(photo_df).first()
        == loaded.embed(resized_df).first()
        != model.embed_photos(photo_df).first()
    )
    assert loaded.fingerprint() != model.fingerprint()

    metadata_path = Path(folder, "model.json")
    metadata_path.write_text(
        metadata_path.read_text().replace('"size": 32', '"size": 33')
    )
    with pytest.raises(FileNotFoundError, match="different saves"):
        DiseaseModel.load(spark, folder)
