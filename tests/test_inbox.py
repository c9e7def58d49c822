"""Tests for streaming from a photo directory. The truncated and corrupt photos are synthetic test data."""

import os
import time
from pathlib import Path

import pytest

from fieldfuse.sources import store
from fieldfuse.streaming import io
from fieldfuse.streaming.inbox import PhotoInbox
from fieldfuse.streaming.ingest import ingest_archive, read_ingested_photos
from tests.helpers import (
    collect_by_key,
    spoof_jpeg_size,
    convert_png,
    noise_image,
    png,
    write_files,
)


def collect_batches(inbox, folder):
    batches = []

    def record_batch(batch_df, batch_id):
        batches.append(sorted(row.path for row in batch_df.collect()))

    inbox.discover()
    io.foreach_update_batch(
        inbox.read_stream(), record_batch, folder, interval=None
    ).awaitTermination()
    return sorted(filter(None, batches))


def test_backlog_is_processed_exactly_once_in_bounded_batches(spark, tmp_path, folder):
    Path(tmp_path, "archive").mkdir()
    inbox = PhotoInbox(
        spark, f"{tmp_path}/archive", f"{folder}/inbox", files_per_batch=3
    )
    assert collect_batches(inbox, folder) == []

    names = [
        ".hidden",
        "_old/a.png",
        "a/_DSC1.JPG",
        "a/deep/b.png",
        "b/50% c.png",
        "b/d.png",
        "empty.jpg",
    ]
    for mtime, name in enumerate(names):
        write_files(inbox.root, {name: b"" if name == "empty.jpg" else b"content"})
        os.utime(f"{inbox.root}/{name}", (mtime, mtime))
    assert collect_batches(inbox, folder) == [names[:3], names[3:6], names[6:]]
    write_files(inbox.root, {"b/late.png": b"content"})
    assert collect_batches(inbox, folder) == [["b/late.png"]]


def test_batches_respect_byte_limit_and_interrupted_listing_recovers(
    spark, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(io, "task_count", lambda _: 1)
    monkeypatch.setattr(io, "BATCH_BYTES_PER_TASK", 400)
    contents = {f"a/{number}.png": bytes(100) for number in range(10)}
    inbox = PhotoInbox(
        spark, write_files(tmp_path / "archive", contents), f"{folder}/inbox"
    )
    assert inbox.discover() == 10
    # Simulate a listing that was interrupted before it published this file.
    min(Path(inbox.folder).rglob("*.parquet")).unlink()
    batches = collect_batches(inbox, folder)
    assert sorted(map(len, batches)) == [2, 4, 4] and sorted(
        sum(batches, [])
    ) == sorted(contents)


def test_discovery_uses_index_and_recovers_from_interrupted_index_update(
    spark, tmp_path, folder, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr("fieldfuse.streaming.inbox.MOST_UNINDEXED_FILES", 2)
    monkeypatch.setattr(store, "MOST_LOOSE_RUNS", 2)
    root = write_files(tmp_path / "archive", {"a": b"1", "b": b"1"})
    inbox = PhotoInbox(spark, root, f"{folder}/inbox", files_per_batch=2)
    assert inbox.discover() == 2
    write_files(root, {"a": b"22"})
    assert inbox.discover() == 1

    write_files(root, {"b": b"22", "c": b"1"})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.ResumableStore, "tidy", interrupt)
        inbox.discover()
    assert collect_batches(inbox, folder) == [["a"], ["a", "b"], ["b", "c"]]
    assert inbox.discover() == 0
    merged, latest = sorted(
        Path(name).parent.name for name in inbox._entered().inputFiles()
    )
    assert merged.startswith(store.MERGED) and latest == f"{store.RUN_COLUMN}=3"


def test_partially_uploaded_photo_is_reingested_when_complete(
    spark, vocabulary, tmp_path, folder
):
    valid_png = png(noise_image(40, 40))
    upload, oversized, deleted = (
        f"{vocabulary.classes[0]}/{name}.jpg" for name in ("upload", "huge", "gone")
    )
    contents = {
        upload: valid_png[:100],
        oversized: spoof_jpeg_size(convert_png(spark, valid_png, "jpeg"), 30_000)[:-9],
        deleted: valid_png,
    }
    root = write_files(tmp_path / "archive", contents)
    PhotoInbox(spark, root, f"{folder}/inbox").discover()
    Path(root, deleted).unlink()

    ingest_query, listing_query = ingest_archive(
        spark, root, vocabulary, folder, interval="1 second"
    )
    try:
        ingest_query.processAllAvailable()
        assert (
            collect_by_key(
                "path", read_ingested_photos(spark, folder, "quarantined")
            ).keys()
            == contents.keys()
        )
        write_files(root, {upload: valid_png})
        deadline = time.monotonic() + 120
        while (
            read_ingested_photos(spark, folder).isEmpty()
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
    finally:
        listing_query.stop()
        io.await_any_and_stop([ingest_query, listing_query])
    assert (
        list(collect_by_key("path", read_ingested_photos(spark, folder))) == [upload]
        and not ingest_query.isActive
    )
    assert collect_by_key(
        "path", read_ingested_photos(spark, folder, "quarantined")
    ).keys() == {oversized, deleted}
