"""Exact near-duplicate grouping using a Jaccard similarity join with multiple global orderings (Rong et al., 2013).

Under any global ordering of shingles, two sufficiently similar sets share a shingle in their prefixes (roughly the
first quarter). Each ordering gives another prefix filter, and a pair must pass them all before its sets are compared:

1. Hash order, with an extended prefix that must share several shingles, prunes most documents up front.
2. Rarest-first order, based on exact counts over the remaining documents, assigns documents to buckets. Positions in
   that order and short signatures bound their overlap.
3. Additional random orderings are checked for each candidate pair from a bucket.

Enumerating every pair in a large near-duplicate group is too expensive, and unnecessary for grouping. Each document
is therefore first compared with one likely match, its hub. After that, only pairs that are still in different
connected components are verified. No link that could change a group is lost. Only `count_links` verifies all pairs.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    arrays_overlap,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    format_string,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zip_with,
)

from fieldfuse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    mix,
    run_start_mask,
)
from fieldfuse.llm.components import connected_components, map_to_component_id
from fieldfuse.llm.frames import (
    Columns,
    Store,
    nest_rows,
    look_up,
    map_texts,
    deduplicate_by_id,
    scratch,
    repartition_if_small,
    stored,
    select_texts,
    unnest_rows,
)
from fieldfuse.llm.postings import Postings, find_duplicate_postings
from fieldfuse.llm.words import Words, window_hashes
from fieldfuse.operators.joins import join_lookup, materialize_join_side

# The first filter extends the prefix, and its required overlap, by one for every this many shingles in a set.
SHINGLES_PER_PREFIX_EXTENSION = 10

# Each bucket is self-joined in tiles of about this many documents per side.
TILE_SIDE = 1000

# Candidates sampled per document in each iteration, while many more candidate pairs remain.
N_PICKS = 4

# Number of 64-bit words in a set's parity signature.
SIGNATURE_WORDS = 16


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are linked if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent`%."""

    shingle_words: int = 5
    percent: int = 75
    n_random_orders: int = 2

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.n_random_orders < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "shingle_words and n_random_orders must be positive, and percent between 1 and 100"
            )

    def least_overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum overlap of a set of this size with any match, which is also a match's minimum size."""
        return (size * self.percent + 99) // 100

    def is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check whether `overlap` meets the Jaccard threshold for two sets whose sizes sum to `total_size`."""
        return overlap * (100 + self.percent) >= total_size * self.percent

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle forms a single one."""
        words = Words(pc.ascii_lower(texts))
        shingles = window_hashes(words.hashes, self.shingle_words)
        sets = []
        for start, stop in itertools.pairwise(words.bounds.tolist()):
            if stop - start < self.shingle_words:
                sets.append(window_hashes(words.hashes[start:stop], stop - start))
            else:
                sorted_shingles = np.sort(
                    shingles[start : stop - self.shingle_words + 1]
                )
                sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
        return sets


def similar_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    Only ASCII letters are lowercased, texts are never truncated, and the threshold is inclusive. A text that is null
    or has no words has no shingles and no links. Rows are deduplicated by id, keeping the text that sorts last. A row
    with a null id is excluded from matching and gets a null component. Extra columns are ignored. Empty input produces
    empty output.
    """
    return _find_similar_groups(deduplicate_by_id(select_texts(docs)), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the lowest-id document in each of the `similar_groups` and all null-id rows, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _find_similar_groups(select_texts(docs), similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return unnest_rows(
        nest_rows(docs, "doc_id").join(
            materialize_join_side(duplicate_ids), "doc_id", "left_anti"
        )
    )


def count_links(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `n_links` (number of direct matches) for each document of `similar_groups`.

    Identical sets are compared once and weighted by their number of copies. All other candidate pairs are verified, so
    the cost is quadratic in the size of a near-duplicate group.
    """
    texts = repartition_if_small(deduplicate_by_id(select_texts(docs)))
    with scratch(texts.sparkSession) as store:
        members, sets, shared_shingles, buckets = _build_index(texts, similarity, store)
        empty_roots = members.select("doc_id", "component_id").limit(0)
        with_signatures = _find_cross_component_buckets(
            buckets, empty_roots, store
        ).join(store(_compute_signatures(sets, shared_shingles)), "doc_id")
        links = store(
            _verified(
                _find_cross_component_pairs(
                    store(with_signatures), similarity
                ).distinct(),
                sets,
                similarity,
                store,
            )
        )

        copy_counts = store(
            members.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("component_id")
            .count()
        )
        neighbors = look_up(
            links.union(links.select("right", "left")),
            copy_counts.toDF("right", "count"),
            "right",
            "left",
        )
        by_component = copy_counts.union(neighbors.select("left", "count")).groupBy(
            "component_id"
        )
        link_counts = store(by_component.agg((F.sum("count") - 1).alias("n_links")))
        with_counts = look_up(members, link_counts, "component_id", "doc_id", "left")
        return stored(
            with_counts.select(
                "doc_id", "n_shingles", coalesce("n_links", lit(0)).alias("n_links")
            ),
            "links",
        )


def _find_similar_groups(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    texts = repartition_if_small(texts)
    with scratch(texts.sparkSession) as store:
        members, sets, shared_shingles, buckets = _build_index(texts, similarity, store)
        roots = connected_components(
            _verified(_pair_with_hubs(buckets, store), sets, similarity, store), store
        )
        roots = _merge_remaining_components(
            buckets, sets, shared_shingles, roots, similarity, store
        )
        return stored(
            map_to_component_id(members, roots, "component_id", "doc_id"),
            "similar-groups",
        )


def _build_index(
    texts: DataFrame, similarity: SimilaritySettings, store: Store
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return all documents with their representatives, the candidate sets, their shared shingles and prefix buckets."""
    members = store(
        _with_representatives(store(_compute_set_digests(texts, similarity)), store)
    )
    candidate_ids = store(
        _filter_by_prefix(texts.filter("doc_id IS NOT NULL"), members, similarity)
    )
    sets = store(
        _build_sets_and_prefixes(
            texts.join(materialize_join_side(candidate_ids), "doc_id", "left_semi"),
            similarity,
        )
    )
    shared_shingles = store(
        _explode_shingles(sets).groupBy("shingle").count().filter("count > 1")
    )
    return (
        members,
        sets,
        shared_shingles,
        store(_build_prefix_buckets(sets, shared_shingles, similarity)),
    )


def _compute_set_digests(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute the size and 128-bit `digest` of each shingle set."""

    def compute_digests(batch: pa.RecordBatch) -> Columns:
        sets = similarity.shingle_sets(batch["text"])
        shingles = np.concatenate(sets)
        offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets])
        low, high = (
            segment_sums(values, offsets, np.uint64).view(np.int64)
            for values in (shingles, mix(shingles))
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "low": low,
            "high": high,
        }

    digests = map_texts(
        texts,
        compute_digests,
        "doc_id bigint, n_shingles bigint, low bigint, high bigint",
    )
    return digests.select(
        "doc_id",
        "n_shingles",
        format_string("%016x%016x", "high", "low").alias("digest"),
    )


def _with_representatives(digests: DataFrame, store: Store) -> DataFrame:
    """Initialize `component_id` to the minimum id with an identical set. Only these representatives are joined."""
    by_digest = digests.filter("n_shingles > 0").groupBy("digest")
    digest_groups = by_digest.agg(
        F.min("doc_id").alias("least"), count("doc_id").alias("n")
    )
    joined = look_up(
        digests, store(digest_groups.filter("n > 1")), "digest", "doc_id", "left"
    )
    representative = when(col("doc_id").isNotNull(), coalesce("least", "doc_id"))
    return joined.select("doc_id", "n_shingles", representative.alias("component_id"))


def _filter_by_prefix(
    texts: DataFrame, members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the representatives whose hash-order prefix has enough shingles that also appear in other prefixes.

    A prefix of `size - least_overlap + extra` shingles contains the first `extra` shingles that its set shares with any
    match (Wang, Li and Feng, 2012). The two prefixes therefore overlap by at least the smaller `extra`.
    """

    def build_prefix_postings(batch: pa.RecordBatch) -> Postings:
        sets = similarity.shingle_sets(batch["text"])
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        prefix_lengths = np.minimum(
            sizes
            - similarity.least_overlap(sizes)
            - (-sizes // SHINGLES_PER_PREFIX_EXTENSION),
            sizes,
        )
        keys = np.concatenate(
            [shingle_set[:length] for shingle_set, length in zip(sets, prefix_lengths)]
        )
        return Postings(
            keys,
            np.repeat(batch["doc_id"].to_numpy(), prefix_lengths),
            np.zeros(len(keys), np.int32),
        )

    prefix_fraction = 1 - similarity.percent / 100 + 1 / SHINGLES_PER_PREFIX_EXTENSION
    n_postings = prefix_fraction * (members.agg(F.sum("n_shingles")).first()[0] or 0)
    shared_counts = (
        find_duplicate_postings(texts, build_prefix_postings, n_postings)
        .groupBy("doc_id")
        .count()
    )
    has_min_overlap = (
        col("count") * SHINGLES_PER_PREFIX_EXTENSION * 100
        >= col("n_shingles") * similarity.percent
    )
    return (
        members.filter("doc_id = component_id")
        .join(shared_counts, "doc_id")
        .filter(has_min_overlap)
        .select("doc_id")
    )


def _build_sets_and_prefixes(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build each document's `shingles` and its random-order `prefixes`, whose hashes are truncated to 32 bits."""
    n_orders = similarity.n_random_orders

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = similarity.shingle_sets(batch["text"])
        prefixes = [
            np.sort(mix(shingle_set + np.uint64(order)))[
                : len(shingle_set) - similarity.least_overlap(len(shingle_set)) + 1
            ]
            for shingle_set in sets
            for order in range(n_orders)
        ]
        prefix_lists = to_list_array(
            np.concatenate(prefixes).astype(np.int32),
            lengths_to_offsets([len(prefix) for prefix in prefixes]),
        )
        return {
            "doc_id": batch["doc_id"],
            "shingles": to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets([len(shingle_set) for shingle_set in sets]),
            ),
            "prefixes": to_list_array(
                prefix_lists, n_orders * np.arange(len(sets) + 1)
            ),
        }

    return map_texts(
        texts,
        shingle_batch,
        "doc_id bigint, shingles array<bigint>, prefixes array<array<int>>",
    )


def _explode_shingles(sets: DataFrame) -> DataFrame:
    return sets.withColumn("size", F.size("shingles")).select(
        "doc_id", "size", explode("shingles").alias("shingle")
    )


def _build_prefix_buckets(
    sets: DataFrame, shared_shingles: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return one row per `shingle` in each rarest-first prefix, excluding shingles unique to one set.

    If this is the first shingle a pair shares, their overlap is at most the number of shingles from that position on.
    `reach` is the largest size of the other set for which that overlap would still meet the threshold.
    """
    remaining = (
        row_number()
        .over(Window.partitionBy("doc_id").orderBy(desc("count"), "shingle"))
        .cast("bigint")
    )
    ranked = look_up(
        _explode_shingles(sets), shared_shingles, "shingle", "doc_id"
    ).withColumn("remaining", remaining)
    in_prefix = (
        col("remaining") * 100 >= col("size").cast("bigint") * similarity.percent
    )
    max_match_size = expr(
        f"remaining * {100 + similarity.percent} div {similarity.percent} - size"
    )
    return ranked.filter(in_prefix).select(
        "shingle", "doc_id", "size", max_match_size.alias("reach")
    )


def _passes_size_filter(other_col: str) -> Column:
    return (col("size") <= col(other_col)["reach"]) & (
        col(other_col)["size"] <= col("reach")
    )


def _pair_with_hubs(buckets: DataFrame, store: Store) -> DataFrame:
    """Pair each document with the most frequent hub across its buckets.

    A bucket's hub is the member with the highest `reach`, and hence the fewest shingles specific to itself.
    """
    hub = F.max(struct("reach", "size", "doc_id")).alias("hub")
    hubs = store(
        buckets.groupBy("shingle")
        .agg(hub, count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    candidates = look_up(buckets, hubs, "shingle", "doc_id").filter(
        _passes_size_filter("hub")
    )
    pair_counts = candidates.groupBy(
        col("doc_id").alias("left"), col("hub.doc_id").alias("right")
    ).count()
    top_hub = max_by("right", struct("count", "right")).alias("right")
    return pair_counts.filter(col("left") != col("right")).groupBy("left").agg(top_hub)


def _merge_remaining_components(
    buckets: DataFrame,
    sets: DataFrame,
    shared_shingles: DataFrame,
    roots: DataFrame,
    similarity: SimilaritySettings,
    store: Store,
) -> DataFrame:
    """Merge the components in `roots` using all remaining cross-component links.

    If hub pairing missed a group, nearly all of its pairs become candidates. Verifying a few random candidates per
    document connects the group and eliminates its other pairs. Sampling repeats as long as it halves the candidate
    count; then all remaining pairs are verified.
    """
    pending = store(_find_cross_component_buckets(buckets, roots, store))
    prev_n_pairs = math.inf
    if pending.isEmpty():
        return roots
    signatures = store(
        _compute_signatures(
            sets.join(
                materialize_join_side(pending.select("doc_id").distinct()), "doc_id"
            ),
            shared_shingles,
        )
    )
    for iteration in itertools.count():
        pairs = _find_cross_component_pairs(
            pending.join(signatures, "doc_id"), similarity
        )
        sampled_ids = array(
            *(
                min_by("right", xxhash64("left", "right", lit([iteration, i])))
                for i in range(N_PICKS)
            )
        )
        sampled = store(
            pairs.groupBy("left").agg(
                array_distinct(sampled_ids).alias("picks"), count("*").alias("n")
            )
        )
        if not (n_pairs := sampled.agg(F.sum("n")).first()[0]):
            return roots
        is_last = n_pairs <= N_PICKS * pending.count() or 2 * n_pairs > prev_n_pairs
        candidates = (
            pairs.distinct()
            if is_last
            else sampled.select("left", explode("picks").alias("right"))
        )
        roots = connected_components(
            _verified(candidates, sets, similarity, store), store, roots
        )
        prev_n_pairs = n_pairs
        if is_last:
            return roots
        pending = store(
            _find_cross_component_buckets(pending.select(buckets.columns), roots, store)
        )


def _compute_signatures(sets: DataFrame, shared_shingles: DataFrame) -> DataFrame:
    """Compute each set's shared shingle count (`n_shared`) and a parity `signature` in which each flips one bit.

    The Hamming distance between two signatures is a lower bound on the number of those shingles in which the sets
    differ (Sandes et al., 2020).
    """
    mask = expr("shiftleft(1L, int(shingle & 63))")
    word_index = pmod(shiftright("shingle", 6), lit(SIGNATURE_WORDS))
    signature = array(
        *(
            bit_xor(when(word_index == i, mask).otherwise(0))
            for i in range(SIGNATURE_WORDS)
        )
    )
    by_doc = look_up(
        _explode_shingles(sets), shared_shingles, "shingle", "doc_id"
    ).groupBy("doc_id")
    return by_doc.agg(count("*").alias("n_shared"), signature.alias("signature"))


def _find_cross_component_buckets(
    buckets: DataFrame, roots: DataFrame, store: Store
) -> DataFrame:
    """Return members of buckets that span multiple components, dropping those that fail the best-case size filter.

    Each row includes its `component_id` and its bucket's `largest` component, `n_members` and `n_outsiders` (members
    outside the largest component).
    """
    labeled = map_to_component_id(
        buckets.withColumn("component_id", col("doc_id")),
        roots,
        "component_id",
        "shingle",
    )
    component_stats = labeled.groupBy("shingle", "component_id").agg(
        count("*").alias("n"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    largest = F.max(struct("n", "component_id"))
    bucket_stats = component_stats.groupBy("shingle").agg(
        largest["component_id"].alias("largest"),
        F.sum("n").alias("n_members"),
        (F.sum("n") - largest["n"]).alias("n_outsiders"),
        struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
            "best_case"
        ),
    )
    members = look_up(
        labeled, store(bucket_stats.filter("n_outsiders > 0")), "shingle", "doc_id"
    )
    return members.filter(_passes_size_filter("best_case"))


def _find_cross_component_pairs(
    bucket_members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each bucket's cross-component pairs that pass the size and signature filters.

    Pairs within a bucket's largest component are never generated.
    """
    n_tile_rows, n_tile_cols = (
        ceil(col(count_col) / TILE_SIDE) for count_col in ("n_outsiders", "n_members")
    )
    member_cols = "doc_id", "component_id", "size", "reach", "n_shared", "signature"

    def assign_tile(n_tiles: Column, name: str) -> Column:
        return pmod(xxhash64("doc_id"), n_tiles).alias(name)

    def explode_tiles(n_tiles: Column, name: str) -> Column:
        return explode(sequence(lit(0), n_tiles - 1)).alias(name)

    left_df = bucket_members.filter("component_id != largest")
    left_df = left_df.select(
        "shingle",
        assign_tile(n_tile_rows, "row"),
        explode_tiles(n_tile_cols, "column"),
        "largest",
        *member_cols,
    )
    other_struct = struct(*member_cols).alias("other")
    right_df = bucket_members.select(
        "shingle",
        explode_tiles(n_tile_rows, "row"),
        assign_tile(n_tile_cols, "column"),
        other_struct,
    )
    is_canonical_pair = expr(
        "other.component_id = largest OR other.component_id < component_id"
    )
    hamming_distance = sum(
        bit_count(expr(f"signature[{i}] ^ other.signature[{i}]"))
        for i in range(SIGNATURE_WORDS)
    )
    total_size = col("size").cast("bigint") + col("other.size")
    passes_signature_filter = similarity.is_enough(
        (col("n_shared") + col("other.n_shared") - hamming_distance) / 2, total_size
    )
    pairs = left_df.join(right_df.hint("merge"), ["shingle", "row", "column"])
    return pairs.filter(
        is_canonical_pair & _passes_size_filter("other") & passes_signature_filter
    ).select(
        greatest("doc_id", "other.doc_id").alias("left"),
        least("doc_id", "other.doc_id").alias("right"),
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilaritySettings, store: Store
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold.

    Full shingle sets are joined only to pairs whose prefixes overlap under every random ordering.
    """

    def join_both_sides(df: DataFrame, column: str) -> DataFrame:
        for side, other_side in itertools.permutations(("left", "right")):
            df = join_lookup(
                df,
                sets.select("doc_id", column).toDF(side, f"{side}_{column}"),
                side,
                other_side,
            )
        return df

    all_prefixes_overlap = array_min(
        zip_with("left_prefixes", "right_prefixes", arrays_overlap)
    )
    candidates = store(
        join_both_sides(store(pairs), "prefixes")
        .filter(all_prefixes_overlap)
        .select("left", "right")
    )
    overlap = F.size(array_intersect("left_shingles", "right_shingles")).cast("bigint")
    total_size = F.size("left_shingles").cast("bigint") + F.size("right_shingles")
    return (
        join_both_sides(candidates, "shingles")
        .filter(similarity.is_enough(overlap, total_size))
        .select("left", "right")
    )
