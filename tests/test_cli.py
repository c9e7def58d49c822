from pathlib import Path

import pytest

from fieldfuse.cli import main
from tests.helpers import load


def run(job, *flags, **options):
    main([job, *flags, *(f"--{name}={value}" for name, value in options.items())])


@pytest.mark.parametrize(
    ("job", "options", "table"),
    [
        ("serve", "requests photos model", "answers"),
        ("ingest-photos", "photos tables", "photos"),
        ("track-metrics", "scores tables", "metrics"),
        ("track-best-epochs", "scores tables", "registry"),
        ("track-climate", "requests model", "daily"),
        ("track-risk", "samples tables", "risk"),
        ("store-photos", "photos tables", "images"),
        ("pack-dataset", "dataset", "images"),
        ("embed-images", "dataset tables", "patch8"),
        ("train-forest --trees=2", "dataset tables", "predictions"),
        ("grow-forest --trees=2", "dataset tables", "leaves"),
        ("query samples.risk_pivot", "tables", "risk_pivot"),
    ],
)
def test_job_writes_non_empty_output_table(
    spark, tiny_dir, folder, job, options, table
):
    tables = dict(
        requests="diagnosis_requests",
        photos="photo_files",
        scores="epoch_scores",
        samples="leaf_samples",
    )
    paths = {option: f"{tiny_dir}/{name}.parquet" for option, name in tables.items()}
    run(
        *job.split(),
        output=folder,
        **{option: paths.get(option, tiny_dir) for option in options.split()},
    )
    assert spark.read.parquet(f"{folder}/{table}").count() > 0
