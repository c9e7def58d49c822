"""Tests for store compaction and bucketing. All partially written and corrupt files are synthetic test data."""

import re
import weakref
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from fieldfuse.models.examples import attach_images
from fieldfuse.sources import files
from fieldfuse.sources import store as store_module
from fieldfuse.sources.store import ResumableStore
from tests.helpers import write_files


@pytest.fixture
def store(spark, tmp_path):
    return ResumableStore(
        spark,
        f"{tmp_path}/it's a store, 100%",
        "id",
        "id bigint, value bigint",
        "value",
    )


def add(store, start, stop, value):
    store.append(
        store.spark.range(start, stop, 1, 2).withColumn(
            "value", lit(value).cast("bigint")
        )
    )


def collect_current_rows(store):
    return sorted(map(tuple, store.current().collect()))


def list_data_files(store):
    return sorted(Path(store.folder).rglob("*.parquet"))


def get_exchange_columns(df, capsys):
    df.explain("formatted")
    return " ".join(re.findall(r"\) \w*Exchange\nInput.*", capsys.readouterr().out))


def test_compaction_rewrites_current_rows_into_few_sorted_files(store):
    add(store, 0, 90, 1), add(store, 80, 100, 2), add(store, 0, 5, None)
    rows_before = collect_current_rows(store)
    store.compact(rows_per_file=30)
    assert (
        collect_current_rows(store) == rows_before
        and store.all_versions().count() == 100
        and store.leftovers() == []
    )
    ids_per_file = [
        pq.ParquetFile(path).read()["id"].to_pylist() for path in list_data_files(store)
    ]
    assert len(ids_per_file) == 4 and all(
        ids == sorted(ids) and len(ids) <= 60 for ids in ids_per_file
    )

    add(store, 99, 101, 4)
    assert collect_current_rows(store) == [
        *rows_before[:-1],
        (99, 4, 4),
        (100, 4, 4),
    ] and store.runs() == [1, 2, 3, 4]
    assert [row.id for row in store.missing(store.spark.range(102)).collect()] == [101]


def test_compacting_200_appends_enables_single_file_lookup_and_keeps_files_from_other_jobs(
    store,
):
    for run in range(1, 201):
        path = Path(store.folder, f"stored_in_run={run}", "part.parquet")
        path.parent.mkdir(parents=True)
        pq.write_table(
            pa.table(
                {
                    "id": [run],
                    "value": [-run],
                    "stored_in_run": pa.array([run], pa.int32()),
                }
            ),
            path,
        )
    original_files = list_data_files(store)
    store.compact(rows_per_file=20)
    assert sorted(map(Path, store.leftovers())) == [
        path.parent for path in original_files if path.exists()
    ]

    for path in list_data_files(store):
        if (
            path in original_files
            or 77 not in pq.ParquetFile(path).read()["id"].to_pylist()
        ):
            path.write_bytes(b"opening this fails")
    assert list(map(tuple, store.look_up(store.spark.range(77, 78)).collect())) == [
        (77, -77, 77)
    ]


@pytest.mark.parametrize("stops_in", ["write_document", "remove_if_own"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    store, monkeypatch, stops_in
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    add(store, 0, 50, 1), add(store, 40, 60, 2)
    rows_before = collect_current_rows(store)
    stale_draft = store.draft_compaction(rows_per_file=10)
    write_files(
        f"{store.folder}/{stale_draft.parts[0].name}",
        {"part-1_00001.parquet": b"PAR1 half written"},
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, stops_in, raise_interrupt)
        store.compact(rows_per_file=10)
    assert collect_current_rows(store) == rows_before

    store.compact(rows_per_file=100)
    assert (
        collect_current_rows(store) == rows_before
        and len(list_data_files(store)) == 1
        and store.leftovers() == []
    )
    with pytest.raises(RuntimeError, match="compacted again"):
        store.adopt(stale_draft)


def test_incremental_compaction_merges_small_runs_without_rewriting_large_part(
    store, monkeypatch
):
    monkeypatch.setattr(store_module, "MOST_LOOSE_RUNS", 2)
    add(store, 100, 1000, 0)
    store.compact(rows_per_file=1000)
    (large_file,) = list_data_files(store)
    for run in range(6):
        add(store, 97 + run, 98 + run, 1)
        store.tidy(rows_per_file=1000)
    assert len(list_data_files(store)) == 2 and large_file.exists()
    assert [row[:2] for row in collect_current_rows(store)] == [
        (key, int(key < 103)) for key in range(97, 1000)
    ]


def test_bucket_count_increases_when_store_exceeds_capacity(store):
    def grow_and_count_buckets(n_rows):
        store.reserve(n_rows, rows_per_file=100)
        store.append(
            store.dealt(
                store.missing(store.spark.range(n_rows)).withColumn("value", col("id")),
                n_tasks=3,
            )
        )
        assert [row[:2] for row in collect_current_rows(store)] == [
            (key, key) for key in range(n_rows)
        ]
        return len(
            {re.search(r"_(\d+)\.", path.name)[1] for path in list_data_files(store)}
        )

    assert [grow_and_count_buckets(n_rows) for n_rows in (9, 1200, 1300)] == [3, 3, 13]
