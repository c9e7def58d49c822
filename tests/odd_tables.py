"""Copies of the standard tables with edge-case rows appended. All added rows are synthetic test data."""

from datetime import datetime
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fieldfuse.sources.tables import SCHEMAS
from tests.helpers import image_row, load, noise_image, png

EXTENDED_TABLES = (
    "photo_files",
    "leaf_samples",
    "sample_images",
    "diagnosis_requests",
    "epoch_scores",
    "run_histories",
)
MIDNIGHT = datetime(2025, 7, 1)


def write_edge_case_tables(source_dir, target_dir):
    terms = {
        row["kind"]: row["term"]
        for row in load(source_dir, "vocab_terms")
        if row["code"] == 1
    }
    extra_rows = dict(
        zip(
            EXTENDED_TABLES,
            (
                _make_photos(terms),
                _make_samples(terms),
                _make_images(),
                _make_requests(terms),
                _make_scores(),
                _make_histories(),
            ),
        )
    )
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows.get(name, []), table.schema)]
        )
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            rows = table.take(np.arange(part, table.num_rows, 3))
            pq.write_table(
                rows, target_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(target_dir)


def write_empty_tables(source_dir, target_dir):
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table.slice(0, 0) if name in EXTENDED_TABLES else table,
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def _make_photos(terms):
    valid_png = png(noise_image(9, 14))
    label = terms["class"]
    content_by_path = {
        f"{label}/a b%20+[1].jpg": valid_png,
        f"{label}/same bytes.png": valid_png,
        f"{label}/.jpeg": valid_png,
        f"{label}/line\nbreak.JPG": valid_png,
        f"{label}/upper.PNG": valid_png,
        f"{label}/trailing.png\n": valid_png,
        f"{label}/old/nested.png": valid_png,
        f"{label}//doubled.png": valid_png,
        f"{label.lower()}/lower.png": valid_png,
        f"{label}.png": valid_png,
        f"{label}/empty.jpg": b"",
        f"{label}/cut.png": valid_png[:120],
        f"{label}/text.jpg": b"not a photo",
    }
    return [
        {"path": path, "modified_at": MIDNIGHT, "content": content}
        for path, content in content_by_path.items()
    ]


def _make_images():
    shapes = {
        "dot": (1, 1),
        "row": (1, 90),
        "column": (75, 2),
        "exact": (224, 224),
        "large": (301, 420),
    }
    return [
        *(image_row(name, noise_image(*shape)) for name, shape in shapes.items()),
        image_row("plain", np.full((30, 41, 3), (200, 10, 77), np.uint8)),
        image_row("black", np.zeros((5, 5, 3), np.uint8)),
        {"image_path": "no pixels", "height": 2, "width": 2, "pixels": None},
        {"image_path": "short", "height": 2, "width": 2, "pixels": bytes(11)},
        {"image_path": "flat", "height": 0, "width": 4, "pixels": b""},
        {"image_path": "negative", "height": -1, "width": -2, "pixels": bytes(6)},
        {"image_path": "overflowing", "height": 2**16, "width": 2**16, "pixels": b""},
    ]


def _make_samples(terms):
    valid_row = {
        "image_path": "plain",
        "label": terms["class"],
        "crop": "NA",
        "region": terms["region"],
        "season": terms["season"],
        "soil_type": terms["soil"],
        "avg_temperature_c": 0.1 + 0.2,
        "humidity_pct": -0.0,
        "rainfall_mm": 1e-300,
        "soil_ph": 7.0,
        "disease_probability": 0.45,
    }
    texts = [
        None,
        "",
        " ",
        f"{terms['region']} ",
        terms["region"].upper(),
        terms["season"],
        "unknown",
        "null",
        "#1",
    ]
    texts += [
        '"',
        '""',
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "back\\slash\\",
        '\\"',
        "\tÖ日本 ",
    ]
    overrides = [
        {},
        {"disease_probability": 0.4499},
        dict.fromkeys(valid_row),
        *({column: text} for column in ("region", "label") for text in texts),
        *({column: None} for column in ("season", "soil_type", "crop")),
        *(
            {column: value}
            for column in ("soil_ph", "disease_probability")
            for value in (None, nan, inf, -inf)
        ),
        *(
            {"image_path": path}
            for path in (
                None,
                "",
                "absent",
                "short",
                "no pixels",
                "dot",
                "row",
                "large",
            )
        ),
    ]
    return [
        valid_row | override | {"sample_id": -(2**62) + i}
        for i, override in enumerate(overrides)
    ]


def _make_requests(terms):
    photo_path = f"{terms['class']}/same bytes.png"
    valid_row = {
        "sent_at": MIDNIGHT,
        "image_path": photo_path,
        "temperature": 20.0,
        "humidity": 60.0,
    }
    overrides = [
        {},
        {},
        {"rainfall": nan, "soil_ph": inf, "season": ""},
        {"region": terms["region"], "soil_type": terms["season"]},
        {"temperature": None},
        {"humidity": -inf, "region": "Nowhere"},
        {"temperature": 1e300},
        *(
            {"image_path": path}
            for path in (
                None,
                "absent",
                f"{terms['class']}/cut.png",
                f"{terms['class']}.png",
            )
        ),
    ]
    requests = [
        valid_row | override | {"request_id": -1 - i}
        for i, override in enumerate(overrides)
    ]
    return requests + requests[2:6] + requests[:1] * 7


def _make_scores():
    def one_hot(class_index, value=1.0):
        return [value if position == class_index else 0.0 for position in range(8)]

    logit_cases = [
        [0.0] * 8,
        [0.0, -0.0] * 4,
        [900.0, 900.0, 899.0, *[-900.0] * 5],
        [1.0, 2.0, 2.0, 2.0, 2.0, 0.0, 0.0, 0.0],
        None,
        [],
        [1.0] * 7,
        [1.0] * 9,
        *(one_hot(3, value) for value in (None, nan, inf, -inf)),
    ]
    entries = [
        (-1, 1, split, y_true, logits)
        for split in ("val", "test")
        for y_true in (1, 7, None, -1, 8)
        for logits in logit_cases
    ]
    entries += [(-2, epoch, "val", 0, one_hot(5)) for epoch in (1, 2, 4)] + [
        (-2, 4, "test", 0, one_hot(5))
    ]
    entries += [
        (run_id, epoch, "val", 2, one_hot(2)) for run_id in (-3, -4) for epoch in (2, 3)
    ]
    scores = [
        {
            "run_id": run_id,
            "epoch": epoch,
            "split": split,
            "sample_id": -(2**62) + i,
            "y_true": y_true,
            "logits": logits,
            "risk_true": (0.5, 0.1, None, 0.9, nan)[i % 5],
            "risk_pred": 0.2,
            "logged_at": MIDNIGHT,
        }
        for i, (run_id, epoch, split, y_true, logits) in enumerate(entries)
    ]
    return scores + scores[::2]


def _make_histories():
    series = [
        None,
        [],
        [0.0, 0.0],
        [None, nan],
        [0, 0.5, 0.5, 0.7, 0.6],
        [-0.1, inf, 0.2, None, -inf, 0.2],
    ]
    return [
        {
            "history_id": -1 - i,
            "val_f1": val_f1,
            "train_loss": series[i - 1] if i else None,
        }
        for i, val_f1 in enumerate(series)
    ]
