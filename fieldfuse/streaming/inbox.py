"""Stream a photo folder in bounded micro-batches.

Spark's file source lists files on the driver and skips empty and hidden ones. Here the executors list the archive
instead, and new or changed files are recorded in a ledger, with one small Parquet file per micro-batch. The file
source then streams the ledger one file at a time, which provides offset tracking, admission control and replay.

The stream tracks ledger files by name, so they cannot be compacted. Their entries are copied to an index that can be.
Each listing is compared against that index and the few unindexed runs, however long the stream has been running.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from fieldfuse.operators.joins import get_latest_versions
from fieldfuse.runtime import checkpoint_to_shared_dir, create_local_df, task_count
from fieldfuse.sources import files
from fieldfuse.sources.archive import (
    LISTING_SCHEMA,
    load_listed_photos,
    resolve_existing_root,
    list_files,
)
from fieldfuse.sources.store import RUN_COLUMN, ResumableStore
from fieldfuse.streaming.io import batch_bytes, file_reader, start

ARRIVAL_COLUMN = "arrival"
ENTRIES_PER_TASK = 1_000_000

# Number of unindexed ledger files that triggers an index update.
MOST_UNINDEXED_FILES = 16


@dataclass(frozen=True)
class PhotoInbox:
    """A streaming source for the files under `root`, tracked by a ledger in `folder`.

    A micro-batch has at most `files_per_batch` files, using the value set at discovery time. If unset, batches are
    sized so that every task gets a bounded number of bytes on average.
    """

    spark: SparkSession
    root: str
    folder: str
    files_per_batch: int | None = None

    def discover(self) -> int:
        """Record files that are new, or whose modification time or size changed, in the ledger and return their count.

        A file listed mid-upload is therefore picked up again once complete. If this call is interrupted, the entries
        already written remain valid and the next call records the rest.
        """
        ledger = self._ledger()
        root = resolve_existing_root(self.spark, self.root)
        listing_df = list_files(
            create_local_df(self.spark, [{"folder": root}], "folder string")
        ).hint("merge")
        changed_df = checkpoint_to_shared_dir(
            listing_df.join(self._entered(), listing_df.columns, "left_anti")
        )
        n_files, n_bytes = changed_df.agg(count("*"), F.sum("n_bytes")).first()
        if n_files or not ledger.runs():
            estimated_batch_size = n_files * batch_bytes(self.spark) // (n_bytes or 1)
            batch_size = self.files_per_batch or max(
                1, min(n_files, estimated_batch_size)
            )
            n_tasks = math.ceil(n_files / max(batch_size, ENTRIES_PER_TASK))
            sort_columns = ("modified_millis", "file")
            sorted_df = changed_df.repartitionByRange(
                n_tasks or 1, *sort_columns
            ).sortWithinPartitions(*sort_columns)
            ledger.append(sorted_df, most_per_file=batch_size)
        return n_files

    def watch(self, interval: str) -> StreamingQuery:
        """Call `discover` every `interval` until the returned query is stopped."""
        rate_df = (
            self.spark.readStream.format("rate")
            .option("rowsPerSecond", 10)
            .option("numPartitions", 1)
            .load()
        )
        writer = rate_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.discover()
        )
        return start(self.spark, writer, f"{self.folder}/watch", interval)

    def read_stream(self) -> DataFrame:
        """Stream the discovered files as archive rows. `arrival` increases with each new version of a file."""
        if not self._ledger().runs():
            self.discover()
        reader = file_reader(
            self.spark, f"{LISTING_SCHEMA}, {RUN_COLUMN} int", files_per_batch=1
        )
        entries_df = reader.option("recursiveFileLookup", True).parquet(
            files.escape_glob(self._ledger().folder)
        )
        repartitioned_df = entries_df.repartition(task_count(self.spark), "file")
        return load_listed_photos(
            repartitioned_df,
            resolve_existing_root(self.spark, self.root),
            col(RUN_COLUMN).alias(ARRIVAL_COLUMN),
        )

    def _entered(self) -> DataFrame:
        """Return the latest ledger entry for each file."""
        index = ResumableStore(
            self.spark,
            f"{self.folder}/index",
            "file",
            f"{LISTING_SCHEMA}, {ARRIVAL_COLUMN} int",
        )
        entries_df = self._catch_up(index).unionByName(
            index.all_versions().drop(RUN_COLUMN)
        )
        latest_entry = max_by(
            struct("modified_millis", "n_bytes"), ARRIVAL_COLUMN
        ).alias("last")
        return entries_df.groupBy("file").agg(latest_entry).select("file", "last.*")

    def _catch_up(self, index: ResumableStore) -> DataFrame:
        """Copy new ledger runs to the index once enough files accumulate, and return the entries still unindexed.

        The high-water mark is updated last. After an interruption the same entries are recopied, which is idempotent.
        """
        ledger = self._ledger()
        high_water_mark_path = f"{self.folder}/indexed_runs.json"
        last_indexed_run = (
            files.read_json_document(self.spark, high_water_mark_path)
            if files.exists(self.spark, high_water_mark_path)
            else 0
        )
        unindexed_df = ledger.versions_after(last_indexed_run).withColumnRenamed(
            RUN_COLUMN, ARRIVAL_COLUMN
        )
        if len(unindexed_df.inputFiles()) < MOST_UNINDEXED_FILES:
            return unindexed_df
        index.append(
            get_latest_versions(unindexed_df, "file", ARRIVAL_COLUMN).hint("rebalance")
        )
        index.tidy(ENTRIES_PER_TASK)
        files.write_document(self.spark, high_water_mark_path, max(ledger.runs()))
        return unindexed_df.limit(0)

    def _ledger(self) -> ResumableStore:
        return ResumableStore(
            self.spark, f"{self.folder}/ledger", "file", LISTING_SCHEMA
        )
