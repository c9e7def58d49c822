"""Deduplication that tolerates skew from heavily duplicated rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Remove duplicate rows, assuming that rows with the same `key_cols` are identical.

    Batch input is deduplicated on all columns, which Spark hash-aggregates before the shuffle; picking one row per
    key would force a sort. Streams keep every key in state, because duplicates may arrive arbitrarily late. Spark
    would send all duplicates of a row to one task, so each Arrow batch is deduplicated first.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(key_cols))
