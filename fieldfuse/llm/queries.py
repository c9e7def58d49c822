"""Predefined corpus queries, with equivalent DuckDB SQL for some of them.

Each query takes a Spark session and the directory containing the corpus tables.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    when,
)

from fieldfuse.llm import (
    context_tree,
    mixing,
    neighbours,
    packing,
    sharding,
    tokens,
    warc,
)
from fieldfuse.llm.frames import deduplicate_by_id
from fieldfuse.llm.jaccard_join import similar_groups
from fieldfuse.llm.language_id import fit_languages, identify_languages
from fieldfuse.llm.lexical_search import rank_documents
from fieldfuse.llm.quality_classifier import classify_documents
from fieldfuse.llm.quality_rules import evaluate_documents
from fieldfuse.llm.substring_dedup import deduplicate_substrings_with_stats
from fieldfuse.llm.term_automaton import TERM_PATTERN
from fieldfuse.llm.unigram import unigram_scores
from fieldfuse.llm.words import WORD_PATTERN, normalize_whitespace
from fieldfuse.runtime import new_shared_path
from fieldfuse.sources.tables import table_path

QUERY_ID_STRIDE = 20
QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
N_SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 5, 2, 1 and up to 3 copies."""
    plan = mixing.plan_mix(
        read_table(spark, data_dir, "documents"), mixing.cycled_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token id checksum."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Compute the `sequence_packing` layout for any DataFrame of documents."""
    chunks = tokens.tokenize_and_chunk(
        docs, tokens.tokenizer_path(TOKENIZER_FILE), SEQUENCE_TOKENS
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents"))


JACCARD_JOIN_SQL = f"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id, translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS text FROM documents
),
texts AS (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM lowered),
starts AS (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM texts WHERE len(words) > 0),
shingles AS (SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle FROM starts),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS partner FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents UNION SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n AS n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled high quality, training on three of four label folds."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(4))
    labels = labels.select("doc_id", col("quality").alias("label"))
    return classify_documents(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its perplexity, and whether it passes the quality rules."""
    return evaluate_documents(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows; return each document's word counts and a digest of its remaining words."""
    deduplicated = deduplicate_substrings_with_stats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    kept_sha256 = sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM documents),
places AS (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM texts),
windows AS (
    SELECT doc_id, place, words[place] AS word, place + 19 <= len(words) AS is_whole,
           array_to_string(words[place:place + 19], ' ') AS phrase
    FROM places
),
judged AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeats FROM windows
),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS cut FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context tree and word unigram models trained on six of seven folds."""
    docs = deduplicate_by_id(read_table(spark, data_dir, "documents"))
    scores = context_tree.score_documents(docs, _is_held_out(7)).select(
        "doc_id", "score", "bits_per_byte"
    )
    return unigram_scores(docs, _is_held_out(7)).join(scores, "doc_id", "left")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalise them, and return metadata for each record read via the index."""
    warc_dir = new_shared_path(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), f"{warc_dir}/written")
    warc.normalise_archives(spark, f"{warc_dir}/written", f"{warc_dir}/indexed")
    records = warc.read_records(
        warc.read_index(spark, f"{warc_dir}/indexed"), f"{warc_dir}/indexed"
    )
    is_revisit = col("record_type") == "revisit"
    return records.select(
        "page_id",
        when(is_revisit, col("declared_bytes"))
        .otherwise(octet_length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, col("declared_digest"))
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        "refers_to",
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
),
resolved AS (
    SELECT *, if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY payload_digest), page_id) AS holder
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(holder = page_id, 'response', 'revisit') AS record_type,
       nullif(holder, page_id) AS refers_to
FROM resolved"""


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard (out of 24), its slot in that shard, and its shard after adding a 25th."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(
        doc_metadata, sharding.build_uniform_tree(N_SHARDS)
    )
    return sharded.withColumn(
        "grown_shard",
        sharding.shard_for_key("doc_id", sharding.build_uniform_tree(N_SHARDS + 1)),
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


TERMS_SQL = f"""unnest(regexp_extract_all(
    translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '{TERM_PATTERN}'
))"""

LEXICAL_SEARCH_SQL = f"""
WITH terms AS (SELECT doc_id, {TERMS_SQL} AS term FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY doc_id),
norms AS (SELECT doc_id, 50 + 50 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {TERMS_SQL} AS term FROM benchmark)
    JOIN counts USING (term) JOIN weights USING (term) JOIN norms USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its monolingual spans, training on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(
        docs, fit_languages(docs.filter(~_is_held_out(4)))
    ).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns the row to fold 2. Rows with a null id are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(2)
