import json
import re
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from fieldfuse.inputs import Inputs
from fieldfuse.queries import archive
from fieldfuse.sources.archive import read_photos
from tests.helpers import collect_by_key, load, png, write_files


@pytest.fixture(scope="module")
def lookup(spark, tiny_dir):
    return Inputs(spark, tiny_dir).lookup()


@pytest.fixture(scope="module")
def photos(spark, vocabulary, tmp_path_factory):
    """60 photos of one class and 5 of another (pixel value = photo number), plus a synthetic corrupt file."""
    contents = {
        f"{vocabulary.classes[code]}/{number}.png": png(
            np.full((6, 9, 3), number, np.uint8)
        )
        for code, numbers in ((0, range(60)), (3, range(100, 105)))
        for number in numbers
    }
    root = write_files(
        tmp_path_factory.mktemp("photos"),
        contents | {f"{vocabulary.classes[3]}/bad.jpg": b"\xff\xd8"},
    )
    return read_photos(spark, root, vocabulary.classes)


def slot_names(vocabulary, class_idx, replicates):
    grid = product(
        vocabulary.terms["region"], vocabulary.terms["season"], range(1, replicates + 1)
    )
    return [
        f"images/{vocabulary.classes[class_idx]}__{r.replace(' ', '_')}__{s}__{n:03d}.jpg"
        for r, s, n in grid
    ]


def sources(rows):
    return {path: row.source_path for path, row in rows.items()}


def test_build_uses_custom_folder_map_size_threshold_and_noise(
    spark, small_dir, vocabulary
):
    rows = collect_by_key(
        "source_path", archive.build_from_folder_map(spark, small_dir)
    )
    scanned = collect_by_key("path", archive.image_scan(spark, small_dir))
    folders = [*vocabulary.classes[:7], "uploads"]
    path_pattern = re.compile(rf"({'|'.join(folders)})/[^/]*\.(jpg|JPG|jpeg|png)")
    assert rows.keys() == set(filter(path_pattern.fullmatch, scanned))
    for path, row in rows.items():
        assert folders[row.disease_class_idx] == path.split("/")[0]
        assert (
            row.label == vocabulary.classes[row.disease_class_idx]
            and row.label in row.image_path
        )
        assert (row.height, row.width, row.disease_label) == (
            96,
            96,
            row.disease_probability >= 0.3,
        )
        assert row.mean_value == pytest.approx(sum(scanned[path][3:6]) / 3, rel=0.01)
    assert np.std(
        [row.disease_probability - row.base_risk for row in rows.values()]
    ) == pytest.approx(0.02, rel=0.2)


def test_assigns_photos_in_slot_order_without_replacement(spark, odd_dir, vocabulary):
    photo_counts = Counter(
        row.label for row in archive.seeded_shuffle(spark, odd_dir).collect()
    )
    regions = vocabulary.terms["region"]
    seasons = vocabulary.terms["season"]
    records = sorted(
        (
            regions.index(row["region"]),
            seasons.index(row["season"]),
            row["sample_id"],
            row["label"],
        )
        for row in load(odd_dir, "leaf_samples")
        if row["region"] in regions and row["season"] in seasons
    )
    expected = {
        sample_id: slot
        for label, n_photos in photo_counts.items()
        for slot, sample_id in enumerate(
            [record[2] for record in records if record[3] == label][:n_photos], 1
        )
    }
    assigned = collect_by_key(
        "source_path", archive.assign_without_reuse(spark, odd_dir)
    )
    assert {row.sample_id: row.slot for row in assigned.values()} == expected
    assert all(path.startswith(f"{row.label}/") for path, row in assigned.items())


@pytest.mark.parametrize(
    "query", [archive.build_dataset, archive.build_dataset_all_photos]
)
def test_build_uses_all_readable_photos_in_small_archive(
    spark, odd_dir, empty_dir, query
):
    readable = collect_by_key(
        "path", archive.image_index(spark, odd_dir)
    ).keys() & collect_by_key("path", archive.image_scan(spark, odd_dir))
    assert collect_by_key("source_path", query(spark, odd_dir)).keys() == readable
    assert query(spark, empty_dir).count() == 0
