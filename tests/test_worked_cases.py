"""Tests that run queries on small synthetic tables and compare them with hand-calculated results."""

import json
from datetime import datetime
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldfuse.queries import features, runs, samples
from fieldfuse.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows

NOON = datetime(2025, 5, 1, 12)
TERMS = {
    "class": "abcdefgh",
    "region": ["North", "South"],
    "season": ["Spring", "Winter"],
    "soil": ["clay"],
}
FIRST = [9, 0, 0, 0, 0, 0, 0, 0]
SECOND = [1, 9, 0, 0, 0, 0, 0, 0]
TIED = [0] * 8

TABLES = {
    "vocab_terms": [
        (term, kind, code)
        for kind, terms in TERMS.items()
        for code, term in enumerate(terms)
    ],
    "risk_priors": [
        ("a", "crop", json.dumps({"North": {"Spring": 0.5, "Winter": 0.1}}))
    ],
    "leaf_samples": [
        (sample_id, image, label, "crop", region, season, 20, 60, 10, "clay", 7, risk)
        for sample_id, image, label, region, season, risk in [
            (1, "twice", "a", "North", "Spring", 0.45),
            (2, "twice", "a", "North", "Spring", 0.4499),
            (3, "once", "a", "North", "Winter", nan),
            (4, "short", "b", "", "Winter", 0.9),
            (5, "absent", "A", None, "Spring", 0.1),
        ]
    ],
    "sample_images": [(path, 1, 1, b"rgb") for path in ("twice", "once", "spare")]
    + [("short", 1, 1, b"rg")],
    "diagnosis_requests": [
        *[(1, NOON, "p", 20, 60, inf, None, None, "", None)] * 2,
        (2, NOON, "p", nan, -5, 0, 99, "clay", "Winter", "South"),
    ],
    "run_histories": [
        (1, [0.9, nan, 0.7, None], None, [], None, None, [0.2]),
        (2, *[None] * 6),
    ],
    "epoch_scores": [
        (1, 1, split, sample_id, y_true, logits, 0.5, 0.5, NOON)
        for split, sample_id, y_true, logits in [
            *[("test", 1, 0, FIRST)] * 2,
            ("test", 2, 0, SECOND),
            ("test", 99, 7, TIED),
            ("test", 4, -1, FIRST),
            ("val", 3, 2, SECOND),
        ]
    ],
    "model_weights": [
        ("scaler.mean", [7], [10, 60, 0, 8, 0, 0, 0]),
        ("scaler.scale", [7], [5, 1, 20, 1, 1, 1, 1]),
    ],
    # One decision stump splits on season; the other's threshold is exactly the samples' scaled temperature.
    "forest_trees": [
        (
            0,
            [0, 1],
            [(5, 0.5, 1, 2, [3, 5]), (-1, 0, -1, -1, [3, 1]), (-1, 0, -1, -1, [0, 4])],
        ),
        (
            1,
            [1, 7],
            [(0, 2.0, 1, 2, [2, 2]), (-1, 0, -1, -1, [2, 0]), (-1, 0, -1, -1, [0, 2])],
        ),
    ],
}

# Logits per run and epoch for two validation samples, one of class 0 and one of class 1.
VALIDATIONS = {
    1: [(FIRST, FIRST), (FIRST, SECOND), (TIED, SECOND)],
    2: [(FIRST, SECOND)],
    3: [(SECOND, FIRST), (SECOND, SECOND), (None, [nan] * 8)],
    4: [(SECOND, FIRST), (SECOND, TIED)],
    5: [(None, None)],
}


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), schema=schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


def test_leaderboard_selects_earliest_best_epoch_and_ranks_ties_equally(
    spark, tmp_path
):
    scores = [
        (run_id, epoch, "val", y_true, y_true, logits, 0.5, 0.5, NOON)
        for run_id, epochs in VALIDATIONS.items()
        for epoch, epoch_logits in enumerate(epochs, 1)
        for y_true, logits in enumerate(epoch_logits)
    ]
    ranked = runs.run_leaderboard(
        spark, write_tables(tmp_path, TABLES | {"epoch_scores": scores})
    )
    expected = [
        (1, 3, 2, 1.0, 1),
        (2, 1, 1, 1.0, 1),
        (3, 2, 2, 0.333333333, 3),
        (4, 2, 2, 0.0, 4),
    ]
    assert_same_rows(ranked.collect(), expected)
