"""An append-only Parquet table for rows that are expensive to compute, such as images and feature vectors.

    {folder}/stored_in_run=N/   rows appended by run N
             merged-ID/         compacted runs, bucketed and sorted by key
             _manifest-N        defines the active folders; the highest N is the current manifest

Compaction writes its data first and commits a new manifest last, so readers see either the old files or the new ones,
even if it is interrupted. Only one job may write to a store at a time.

Images are stored and compacted as `packed_pixels`, and only unpacked when a query selects `pixels`.
"""

import functools
import math
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from fieldfuse.operators.joins import get_latest_versions, filter_by_keys
from fieldfuse.runtime import create_local_df, task_count, temporary_defaults
from fieldfuse.sources import files
from fieldfuse.sources.buckets import (
    repartition_by_bucket,
    get_max_buckets,
    read_bucketed,
    write_bucketed,
)
from fieldfuse.sources.packed_pixels import pack_pixels, packed_schema, unpack_pixels
from fieldfuse.sources.tables import get_write_options

RUN_COLUMN = "stored_in_run"
MERGED, MANIFEST = "merged-", "_manifest-"

# Publish output files on task commit rather than on job commit.
TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# A merge's shuffle files are as large as the store. By default they remain until the next garbage collection.
MERGE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Number of unmerged runs that triggers compaction in `tidy`.
MOST_LOOSE_RUNS = 16

# `reserve` lets buckets grow to this multiple of their target size before rebucketing.
BUCKET_GROWTH_FACTOR = 4


class MergedPart(NamedTuple):
    name: str
    n_buckets: int
    n_rows: int


@dataclass(frozen=True)
class Manifest:
    """A versioned description of the store's layout.

    `parts`, oldest first, contain the runs up to `merged_runs`. Later runs use `run_buckets` buckets (0 if unbucketed).
    """

    number: int = 0
    parts: Sequence[MergedPart] = ()
    merged_runs: int = 0
    run_buckets: int = 0


@dataclass(frozen=True)
class ResumableStore:
    """A table of rows identified by `key`, where each run appends to its own folder.

    An interrupted run keeps the output of its committed tasks, and partially written files are never visible.
    The next run uses `missing` to find the remaining work. Files are immutable: writing an existing key
    supersedes its earlier row. A row whose `retired_without` column is null is a tombstone that deletes the key.
    """

    spark: SparkSession
    folder: str
    key: str
    schema: str
    retired_without: str | None = None

    def runs(self) -> list[int]:
        manifest = self._manifest()
        return [*range(1, manifest.merged_runs + 1), *self._loose_runs(manifest)]

    def append(self, df: DataFrame, most_per_file: int = 0) -> None:
        """Append `df` as the next run, without a shuffle. Keys must be unique within `df`."""
        run = max(self.runs(), default=0) + 1
        run_df = df.select(
            *StructType.fromDDL(self.schema).names, lit(run).alias(RUN_COLUMN)
        )
        self._write(
            pack_pixels(run_df),
            f"{RUN_COLUMN}={run}",
            self._manifest().run_buckets,
            most_per_file,
        )

    def all_versions(self) -> DataFrame:
        """Return every row with its `stored_in_run`, including superseded rows not yet removed by compaction."""
        return unpack_pixels(self._read(self._manifest()))

    def versions_after(self, run: int) -> DataFrame:
        """Return the rows of `all_versions` appended after `run`. Earlier run folders are not scanned."""
        manifest = self._manifest()
        if run < manifest.merged_runs:
            return unpack_pixels(self._read(manifest).filter(col(RUN_COLUMN) > run))
        return unpack_pixels(self._read(replace(manifest, parts=(), merged_runs=run)))

    def current(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        Superseded rows are identified from the keys alone. Wide rows are not shuffled as long as few rows are
        superseded or the store is bucketed.
        """
        return (
            self.all_versions()
            if len(self.runs()) < 2
            else self._in_force(self._read(self._manifest()))
        )

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the distinct `keys`. Small lookups use bucket pruning on merged parts."""
        return self._in_force(
            filter_by_keys(self._read(self._manifest()), keys.select(self.key))
        )

    def missing(self, expected_df: DataFrame, compare: Sequence[str] = ()) -> DataFrame:
        """Return the rows of `expected_df` whose key is not stored, or whose latest row differs in `compare`."""
        stored_df = self.all_versions().select(self.key, RUN_COLUMN, *compare)
        if compare:
            stored_df = stored_df.groupBy(self.key).agg(
                *(max_by(name, RUN_COLUMN).alias(name) for name in compare)
            )
        return expected_df.join(stored_df, [self.key, *compare], "left_anti")

    def reserve(self, n_rows: int, rows_per_file: int) -> None:
        """Set a bucket count sized for `n_rows` and shared by all runs, so that joins never shuffle the store.

        Existing rows are compacted first if they are unbucketed or have far too few buckets.
        """
        manifest = self._manifest()
        required_buckets = self._bucket_count(n_rows, rows_per_file)
        if required_buckets > BUCKET_GROWTH_FACTOR * manifest.run_buckets:
            n_buckets = max(
                required_buckets, min(task_count(self.spark), math.isqrt(n_rows))
            )
            self.adopt(
                replace(
                    self._merge(manifest, 0, rows_per_file, n_buckets),
                    run_buckets=n_buckets,
                )
            )

    def dealt(self, df: DataFrame, n_tasks: int) -> DataFrame:
        """Repartition `df` to match the buckets set by `reserve`. Call before adding wide columns, then `append`."""
        return repartition_by_bucket(
            df, self.key, self._manifest().run_buckets, n_tasks
        )

    def compact(self, rows_per_file: int) -> None:
        """Compact the whole store into files of about `rows_per_file` rows, capped at twice that.

        Rows keep their `stored_in_run`. DataFrames created before the compaction must be recreated.
        """
        self.adopt(self.draft_compaction(rows_per_file))

    def tidy(self, rows_per_file: int) -> None:
        """Compact unmerged runs once enough accumulate. Call after every append if the store receives small batches.

        Compaction is size-tiered: earlier parts are included only if they are not much larger. Rewrites per row and
        files opened per lookup therefore grow logarithmically with the size of the store.
        """
        manifest = self._manifest()
        if len(self._loose_runs(manifest)) < MOST_LOOSE_RUNS:
            return
        retained_parts = list(manifest.parts)
        n_rows = self._read(replace(manifest, parts=())).count()
        while retained_parts and retained_parts[-1].n_rows <= 2 * n_rows:
            n_rows += retained_parts.pop().n_rows
        self.adopt(
            self._merge(
                manifest, len(retained_parts), rows_per_file, manifest.run_buckets
            )
        )

    def draft_compaction(self, rows_per_file: int) -> Manifest:
        """Stage a full compaction. Its files are not visible until the returned manifest is committed with `adopt`."""
        staged = self._merge(self._manifest(), 0, rows_per_file)
        return (
            replace(staged, run_buckets=staged.parts[0].n_buckets)
            if staged.run_buckets and staged.parts
            else staged
        )

    def adopt(self, manifest: Manifest) -> None:
        """Commit a staged manifest, then delete any `leftovers` written by this Spark application."""
        if manifest.number != self._manifest().number + 1:
            raise RuntimeError(
                f"{self.folder} was compacted again since this draft was written"
            )
        path = files.reserve_path(
            self.spark, f"{self.folder}/{MANIFEST}{manifest.number}"
        )
        files.write_document(self.spark, path, asdict(manifest))
        for orphan_path in self.leftovers():
            files.remove_if_own(self.spark, orphan_path)

    def leftovers(self) -> list[str]:
        """List orphaned paths that can be deleted: superseded runs, parts and manifests, and abandoned compactions."""
        manifest = self._manifest()
        active_names = {f"{MANIFEST}{manifest.number}", *self._folders(manifest)}
        names = (
            name
            for name in files.children(self.spark, self.folder)
            if name.startswith((RUN_COLUMN, MERGED, MANIFEST))
        )
        return [
            f"{self.folder}/{name}"
            for name in sorted(names)
            if name not in active_names
        ]

    def _manifest(self) -> Manifest:
        versions = files.list_child_numbers(self.spark, self.folder, MANIFEST)
        if not versions:
            return Manifest()
        document = files.read_json_document(
            self.spark, f"{self.folder}/{MANIFEST}{versions[-1]}"
        )
        return Manifest(
            **document | {"parts": [MergedPart(*part) for part in document["parts"]]}
        )

    def _loose_runs(self, manifest: Manifest) -> list[int]:
        runs = files.list_child_numbers(self.spark, self.folder, f"{RUN_COLUMN}=")
        return [run for run in runs if run > manifest.merged_runs]

    def _folders(self, manifest: Manifest) -> dict[str, int]:
        """Map each active folder to its bucket count."""
        run_folders = {
            f"{RUN_COLUMN}={run}": manifest.run_buckets
            for run in self._loose_runs(manifest)
        }
        return {part.name: part.n_buckets for part in manifest.parts} | run_folders

    def _read(self, manifest: Manifest) -> DataFrame:
        schema = packed_schema(f"{self.schema}, {RUN_COLUMN} int")
        folders_by_bucket_count = defaultdict(list)
        for name, n_buckets in self._folders(manifest).items():
            folders_by_bucket_count[n_buckets].append(name)
        unbucketed_paths = [
            files.escape_glob(f"{self.folder}/{name}")
            for name in folders_by_bucket_count.pop(0, [])
        ]
        dfs = [
            read_bucketed(self.spark, self.folder, names, schema, self.key, n)
            for n, names in folders_by_bucket_count.items()
        ]
        if unbucketed_paths:
            dfs.append(self.spark.read.schema(schema).parquet(*unbucketed_paths))
        return (
            functools.reduce(DataFrame.union, dfs)
            if dfs
            else create_local_df(self.spark, [], schema)
        )

    def _in_force(self, versions_df: DataFrame) -> DataFrame:
        latest_df = unpack_pixels(
            get_latest_versions(versions_df, self.key, RUN_COLUMN)
        )
        return (
            latest_df.dropna(subset=self.retired_without)
            if self.retired_without
            else latest_df
        )

    def _merge(
        self,
        manifest: Manifest,
        n_retained: int,
        rows_per_file: int,
        n_buckets: int = 0,
    ) -> Manifest:
        """Merge everything after the first `n_retained` parts into one part and return the staged manifest."""
        parts = list(manifest.parts[:n_retained])
        last_run = max(self._loose_runs(manifest), default=manifest.merged_runs)
        if last_run:
            versions_df = pack_pixels(
                self._read(replace(manifest, parts=manifest.parts[n_retained:]))
            )
            n_rows = versions_df.select(self.key).distinct().count()
            n_buckets = n_buckets or self._bucket_count(n_rows, rows_per_file)
            parts.append(MergedPart(f"{MERGED}{uuid.uuid4().hex}", n_buckets, n_rows))
            latest_df = repartition_by_bucket(
                get_latest_versions(versions_df, self.key, RUN_COLUMN),
                self.key,
                n_buckets,
                n_buckets,
            )
            with temporary_defaults(self.spark, MERGE_SETTINGS):
                self._write(latest_df, parts[-1].name, n_buckets, 2 * rows_per_file)
        return replace(
            manifest, number=manifest.number + 1, parts=parts, merged_runs=last_run
        )

    def _bucket_count(self, n_rows: int, rows_per_file: int) -> int:
        if rows_per_file < 1:
            raise ValueError("a file must hold at least one row")
        return min(
            max(1, math.ceil(n_rows / rows_per_file)), get_max_buckets(self.spark)
        )

    def _write(
        self, df: DataFrame, name: str, n_buckets: int, most_per_file: int
    ) -> None:
        path = files.reserve_path(self.spark, f"{self.folder}/{name}")
        options = (
            TASK_COMMIT_OPTIONS
            | get_write_options(df)
            | {"maxRecordsPerFile": most_per_file}
        )
        if n_buckets:
            write_bucketed(df, path, self.key, n_buckets, options)
        else:
            df.write.options(**options).parquet(path)
