"""Pipeline that turns raw documents into training sequences: filter, deduplicate (two passes), mix and pack.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last preserve
the input columns. Every stage handles nulls in any column, texts of any length, extra columns, and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from fieldfuse.llm.frames import relay, stored
from fieldfuse.llm.jaccard_join import drop_near_duplicates
from fieldfuse.llm.mixing import cycled_weights, mix_documents
from fieldfuse.llm.packing import pack_pieces
from fieldfuse.llm.quality_rules import filter_documents
from fieldfuse.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    TOKENIZER_FILE,
    read_table,
)
from fieldfuse.llm.substring_dedup import deduplicate_substrings
from fieldfuse.llm.tokens import tokenize_and_chunk, tokenizer_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short or repetitive texts and per-language perplexity outliers. Duplicate rows are treated alike."""
    return filter_documents(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 20-word spans and drop documents left empty. Duplicate ids count once; null ids are kept."""
    return deduplicate_substrings(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0-3 times, keeping its id, to match source weights that cycle through 5, 2, 1 (nulls last)."""
    return mix_documents(docs, cycled_weights(SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into 2048-token sequences. Null text yields only an EOS token.

    Each output row is a chunk with its token `ids` and position; `assemble_sequences` concatenates the chunks.
    """
    chunks = tokenize_and_chunk(docs, tokenizer_path(TOKENIZER_FILE), SEQUENCE_TOKENS)
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_quality),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory.

    Each intermediate table is deleted once the next one is fully written. Only the final table is kept.
    """
    docs, (last_name, last_stage) = read_table(spark, sf_dir, "documents"), STAGES[-1]
    with relay(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(last_stage(spark, docs, sf_dir), last_name)
