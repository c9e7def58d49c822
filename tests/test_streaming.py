"""Tests for streaming jobs, with out-of-order rows over several micro-batches, a restart and a replayed batch."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fieldfuse.queries import streams
from fieldfuse.streaming import ingest, io, monitoring, serving
from fieldfuse.streaming.io import STATE_SETTINGS, read_stream
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    noise_image,
    png,
    run_sql,
    write_files,
)


@pytest.fixture
def deliver(spark, odd_dir, tmp_path, folder):
    def run_stream(table_name, start_query):
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()
        for file_index, row_indices in enumerate(
            np.array_split(np.random.default_rng(0).permutation(table.num_rows), 3)
        ):
            pq.write_table(table.take(row_indices), input_dir / f"{file_index}.parquet")
            if file_index:
                start_query(
                    read_stream(spark, str(input_dir), table_name, files_per_batch=1)
                ).awaitTermination()
            if file_index == 1:
                delete_batch_commit(folder, batch_id=1)

    return run_stream


def delete_batch_commit(folder, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash after its output is written but before it commits."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(folder, "progress/commits", name).unlink()


def test_upserts_persist_across_snapshots_and_uncommitted_batch_is_ignored(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(io, "SNAPSHOT_BATCHES", 2)
    table = io.BatchTable(spark, folder, "name string, value int", key=["name"])
    expected = {}
    assert table.read().collect() == []
    for batch_id, changes in enumerate(
        [{"a": 0, "b": 0}, {"b": 1}, {"c": 2, "b": 2}, {}, {"a": 4}, {"c": 5}]
    ):
        table.write(spark.createDataFrame(changes.items(), table.schema), batch_id)
        expected |= changes
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "batch=4",
        "batch=5",
    }
    Path(folder, "batch=5/_SUCCESS").unlink()
    assert dict(table.read().collect()) == {"a": 4, "b": 2, "c": 2}


def test_epoch_metrics(spark, odd_dir, deliver, folder):
    deliver(
        "epoch_scores", lambda scores: monitoring.track_epoch_metrics(scores, folder)
    )
    expected = run_sql(odd_dir, streams.EPOCH_METRICS_STREAM_SQL)[1]
    assert_same_rows(monitoring.metrics_table(spark, folder).read().collect(), expected)
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_best_epochs(spark, odd_dir, deliver, folder):
    deliver("epoch_scores", lambda scores: monitoring.track_best_epochs(scores, folder))
    expected = run_sql(odd_dir, streams.BEST_CHECKPOINT_STREAM_SQL)[1]
    assert_same_rows(
        monitoring.registry_table(spark, folder).read().collect(), expected
    )


def test_late_arriving_scores_can_change_best_epoch(spark, tiny_dir, tmp_path, folder):
    schema = pq.read_table(f"{tiny_dir}/epoch_scores.parquet").schema
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_and_get_best_epochs(*scores):
        rows = [
            {
                "run_id": 1,
                "epoch": epoch,
                "split": "val",
                "sample_id": sample_id,
                "y_true": 0,
                "logits": np.eye(8)[y_pred],
            }
            for epoch, sample_id, y_pred in scores
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        monitoring.track_best_epochs(
            read_stream(spark, str(input_dir), "epoch_scores"), folder
        ).awaitTermination()
        return list(
            map(tuple, monitoring.registry_table(spark, folder).read().collect())
        )

    assert ingest_and_get_best_epochs((1, 1, 0), (2, 1, 0), (2, 2, 1)) == [
        (1, 1, 1.0, 1)
    ]
    assert ingest_and_get_best_epochs((1, 2, 1), (1, 3, 2), (1, 1, 0)) == [
        (1, 2, 0.333333333, 2)
    ]


def test_daily_forest(spark, odd_dir, model, vocabulary, deliver, folder):
    deliver(
        "diagnosis_requests",
        lambda df: monitoring.track_daily_forest(df, model.climate, vocabulary, folder),
    )
    expected = run_sql(odd_dir, streams.DAILY_FOREST_STREAM_SQL)[1]
    assert_same_rows(
        monitoring.daily_forest_table(spark, folder).read().collect(), expected
    )


def test_regional_risk(spark, odd_dir, vocabulary, deliver, folder):
    deliver(
        "leaf_samples",
        lambda samples: monitoring.track_regional_risk(samples, vocabulary, folder),
    )
    expected = run_sql(odd_dir, streams.RISK_TABLE_STREAM_SQL)[1]
    assert_same_rows(monitoring.risk_table(spark, folder).read().collect(), expected)


def test_embedding_is_recomputed_only_when_photo_changes(
    spark, model, tmp_path, folder, monkeypatch
):
    photo_path = tmp_path / "archive/a/_1.png"
    input_dir = f"{tmp_path}/inbox"
    broadcasts = []

    def write_and_score_photo(content, mtime, request_id):
        write_files(photo_path.parent, {photo_path.name: content})
        os.utime(photo_path, (mtime, mtime))
        request_sql = f"SELECT {request_id}L request_id, 'a/_1.png' image_path, 20D temperature, 60D humidity"
        spark.sql(request_sql).write.mode("append").parquet(input_dir)
        requests = read_stream(spark, input_dir, "diagnosis_requests")
        serving.serve_requests(
            requests, f"{tmp_path}/archive", model, folder
        ).awaitTermination()
        return collect_by_key("request_id", serving.answer_table(spark, folder).read())[
            request_id
        ].risk_score

    valid_png = png(noise_image(9, 9))
    initial_risk = write_and_score_photo(valid_png, mtime=1000, request_id=1)
    monkeypatch.setattr(
        type(spark.sparkContext), "broadcast", lambda _, value: broadcasts.append(value)
    )
    # The simulated corruption goes undetected because a photo with unchanged mtime and size is not re-read.
    assert (
        write_and_score_photo(valid_png[::-1], mtime=1000, request_id=2)
        == initial_risk
        is not None
        and not broadcasts
    )
    assert (
        write_and_score_photo(valid_png[::-1], mtime=2000, request_id=3) is None
        and not broadcasts
    )
    assert (
        write_and_score_photo(b"damaged", mtime=1000, request_id=4) is None
        and not broadcasts
    )
    assert serving.embedding_store(spark, folder, model).runs() == [1, 2, 3]


def test_ingest_archive_loads_new_photos_and_quarantines_empty_files(
    spark, vocabulary, tmp_path, folder
):
    paths = [
        f"{vocabulary.classes[0]}/{name}"
        for name in ("50% shade.png", "b.jpg", "_DSC0001.JPG", ".c.png")
    ]
    empty_file = f"{vocabulary.classes[0]}/empty.jpg"
    for path in paths:
        root = write_files(
            tmp_path / "archive", {path: png(noise_image(3, 4)), empty_file: b""}
        )
        io.await_any_and_stop(ingest.ingest_archive(spark, root, vocabulary, folder))
    assert sorted(
        collect_by_key("path", ingest.read_ingested_photos(spark, folder))
    ) == sorted(paths)
    assert list(
        collect_by_key(
            "path", ingest.read_ingested_photos(spark, folder, "quarantined")
        )
    ) == [empty_file]
