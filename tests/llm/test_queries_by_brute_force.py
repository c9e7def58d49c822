"""End-to-end query tests against row-by-row reference implementations. All texts and pages are synthetic."""

import hashlib
import itertools
import json
import math
import string
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from fieldfuse.functions.draws import DEFAULT_SEED
from fieldfuse.llm import queries
from fieldfuse.llm.additive_model import (
    LEAF_L2_PENALTY,
    N_BINS,
    N_PAIR_BINS,
    AdditiveModel,
)
from fieldfuse.llm.packing import plan_sequences
from fieldfuse.llm.quality_classifier import FEATURES, fit_classifier, text_features
from fieldfuse.llm.tokens import tokenizer_path
from tests.helpers import collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_row_counts,
    split_lowercase_words,
    make_prose,
    make_document_rows,
    split_words,
)
from tests.llm.test_language_models import SequentialTree
from tests.llm.test_packing import count_sequence_tokens

# The initial seed used by Spark's xxhash64.
SPARK_HASH_SEED = 42

TEXTS = [
    *(text for text in EDGE_CASE_TEXTS if len(text or "") < 10_000),
    make_prose(1, 2500),
    *(
        make_prose(n, 5 + n % 40).upper() if n % 2 else make_prose(n, 5 + n % 40)
        for n in range(120)
    ),
]
ROWS = make_document_rows(TEXTS)
LABELS = [
    (doc_id, int(not (text or "").isupper())) for doc_id, text in enumerate(TEXTS)
]
HTMLS = [None, "", *["é" * 500, "s" * 999, "<p>\r\n\r\nWARC/1.1\r\n" * 90] * 3]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, schema, rows in [
        ("documents", SCHEMA, ROWS),
        ("labels", "doc_id bigint, quality int", LABELS),
        (
            "pages",
            "page_id bigint, url string, html string",
            [(n, None, html) for n, html in enumerate(HTMLS)],
        ),
    ]:
        table = pa.table(
            list(map(list, zip(*rows))),
            schema=to_arrow_schema(StructType.fromDDL(schema)),
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def held_out(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == 2


def bisect_root(increasing_fn, low, high):
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if increasing_fn(mid) < 0 else (low, mid)
    return low


def test_source_mix_targets_and_sampling_rates_match_bisection(spark, data_dir):
    mix_by_id = collect_by_key("doc_id", queries.source_mix(spark, data_dir))
    weights = {"s0": 5, "s1": 2, "s2": 1}
    sizes_by_source = {
        source: {row[0]: len(split_words(row[1])) for row in ROWS if row[3] == source}
        for source in weights
    }
    totals = {
        source: sum(doc_sizes.values()) for source, doc_sizes in sizes_by_source.items()
    }

    def target_size(source, scale):
        return min(3 * totals[source], scale * weights[source])

    def sampling_rate(size, tilt):
        return math.exp(min(tilt * size, math.log(3)))

    scale = bisect_root(
        lambda scale: sum(
            target_size(source, scale) - totals[source] for source in weights
        ),
        0,
        1e6,
    )
    for source, doc_sizes in sizes_by_source.items():
        target, rows = target_size(source, scale), [
            mix_by_id[doc_id] for doc_id in doc_sizes
        ]
        tilt = bisect_root(
            lambda tilt: sum(
                size * sampling_rate(size, tilt) for size in doc_sizes.values()
            )
            - target,
            -5,
            5,
        )
        assert [(row.size, row.source_size) for row in rows] == [
            (size, totals[source]) for size in doc_sizes.values()
        ]
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert [row.rate for row in rows] == pytest.approx(
            [sampling_rate(size, tilt) for size in doc_sizes.values()], abs=0.01
        )
        shortfall = target - sum(row.taken for row in rows)
        assert abs(shortfall) <= 0.01 * target
        assert all(
            abs(shortfall) <= abs(shortfall - row.size)
            for row in rows
            if row.copies < 3
        )


def test_sequence_packing_has_correct_checksums_and_contiguous_offsets(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    expected = Counter()
    for doc_id, text in enumerate(TEXTS):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, chunk in enumerate(itertools.batched(token_ids, 2048)):
            expected[
                doc_id,
                chunk_index,
                2048 * chunk_index,
                len(chunk),
                zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
            ] += 1
    rows = queries.sequence_packing(spark, data_dir).collect()
    sequence_lengths = Counter()
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
            for row in rows
        )
        == expected
    )
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048 and len(
        sequence_lengths
    ) == math.ceil(sequence_lengths.total() / 2048)


def brute_force_min_sequences(lengths, capacity, free_space=()):
    """Return the minimum number of sequences needed by trying every placement of every chunk."""
    if not lengths:
        return len(free_space)
    candidates = [
        (*free_space[:i], available - lengths[0], *free_space[i + 1 :])
        for i, available in enumerate((*free_space, capacity))
    ]
    return min(
        brute_force_min_sequences(lengths[1:], capacity, remaining)
        for remaining in candidates
        if min(remaining) >= 0
    )


def test_small_packing_plans_are_nearly_always_optimal():
    optimality_gaps = Counter()
    for lengths in np.random.default_rng(0).integers(1, 13, (200, 7)):
        n_sequences = len(
            count_sequence_tokens(plan_sequences(np.bincount(lengths, minlength=13)))
        )
        optimality_gaps[
            n_sequences - brute_force_min_sequences(lengths.tolist(), 12)
        ] += 1
    assert optimality_gaps.keys() <= {0, 1} and optimality_gaps[0] >= 190


def reference_features(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    n_words = max(len(words), 1)
    n_chars = max(len("".join(words)), 1)
    n_lines = max(len(lines), 1)

    def repetition_ratio(width):
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        window_counts = Counter(windows)
        return (
            len(
                {
                    start + offset
                    for start, window in enumerate(windows)
                    if window_counts[window] > 1
                    for offset in range(width)
                }
            )
            / n_words
        )

    char_classes = (
        "#*$%&|<>",
        string.ascii_uppercase,
        string.digits,
        string.punctuation,
        ".",
        ",",
        "!?",
    )
    return np.float32(
        [
            len(words),
            len("".join(words)) / n_words,
            len(words) / n_lines,
            sum(len(word.encode()) <= 3 for word in words) / n_words,
            sum(len(word.encode()) > 12 for word in words) / n_words,
            math.log1p(len(set(words))) / math.log1p(n_words),
            max(Counter(words).values(), default=0) / n_words,
            repetition_ratio(2),
            repetition_ratio(8),
            (len(lines) - len(set(lines))) / n_lines,
            *(
                sum(char in char_class for char in text) / n_chars
                for char_class in char_classes
            ),
            sum(not char.isascii() for char in text) / n_chars,
        ]
    ).tolist()


def reference_score(model, features):
    bins = [
        sum(edge < value for edge in edges)
        for edges, value in zip(model.edges, features)
    ]
    pair_bins = [bin_index * N_PAIR_BINS // N_BINS for bin_index in bins]
    log_odds = model.intercept + sum(
        table[bin_index] for table, bin_index in zip(model.tables, bins)
    )
    for table, (first, second) in zip(model.pair_tables, model.pairs):
        log_odds += table.reshape(N_PAIR_BINS, N_PAIR_BINS)[
            pair_bins[first], pair_bins[second]
        ]
    return 1 / (1 + math.exp(-log_odds))


def test_quality_classifier_matches_reference_features_and_scores(spark, data_dir):
    features_df = text_features(queries.read_table(spark, data_dir, "documents"))
    train_labels_df = spark.createDataFrame(
        [row for row in LABELS if not held_out(row[0], 4)], "doc_id bigint, label int"
    )
    model = fit_classifier(features_df, train_labels_df)
    features_by_id = collect_by_key("doc_id", features_df)
    scores_by_id = collect_by_key("doc_id", queries.quality_classifier(spark, data_dir))
    for doc_id, text in enumerate(TEXTS):
        expected_features = reference_features(text or "")
        assert [features_by_id[doc_id][name] for name in FEATURES] == pytest.approx(
            expected_features
        )
        score = reference_score(model, expected_features)
        assert tuple(scores_by_id[doc_id]) == (
            doc_id,
            held_out(doc_id, 4),
            pytest.approx(score),
            score >= 0.7,
        )


def test_single_boosting_step_matches_greedy_depth_two_tree():
    values = np.arange(8.0).repeat(8)
    labels = (
        np.random.default_rng(1).random(64)
        < np.repeat([0.1, 0.2, 0.9, 0.8, 0.3, 0.2, 1, 0.9], 8)
    ).astype(float)
    prior = (labels.sum() + 1) / (len(labels) + 2)

    def fit_leaf(mask):
        gradient = (labels[mask] - prior).sum()
        step = gradient / (mask.sum() * prior * (1 - prior) + LEAF_L2_PENALTY)
        return gradient * step, step

    def fit_tree(mask, depth):
        if not depth:
            return mask * fit_leaf(mask)[1]
        splits = [
            (mask & (values <= threshold), mask & (values > threshold))
            for threshold in range(8)
        ]
        return sum(
            fit_tree(child, depth - 1)
            for child in max(
                splits, key=lambda split: sum(fit_leaf(child)[0] for child in split)
            )
        )

    model = AdditiveModel.fit(values[:, None], labels, n_cycles=1, n_pairs=0, rate=1)
    odds = prior / (1 - prior) * np.exp(fit_tree(np.ones(64, bool), 2))
    assert model.probabilities(values[:, None]) == pytest.approx(odds / (1 + odds))


def test_language_model_scores_match_unigram_and_sequential_tree_references(
    spark, data_dir
):
    tree = SequentialTree(depth=4)
    token_counts = Counter()
    for doc_id, text in enumerate(TEXTS):
        if not held_out(doc_id, 7):
            tree.log10_probability(text, learn=True)
            token_counts.update([*split_lowercase_words(text), None])
    scores_by_id = collect_by_key(
        "doc_id", queries.language_model_scores(spark, data_dir)
    )
    n_train_tokens = token_counts.total()
    for doc_id, text in enumerate(TEXTS):
        row, tokens = scores_by_id[doc_id], [*split_lowercase_words(text), None]
        expected = (
            held_out(doc_id, 7),
            len(tokens),
            sum(token in token_counts for token in tokens),
            n_train_tokens,
        )
        base_score = sum(
            math.log10(
                (token_counts[token] + 1) / (n_train_tokens + len(token_counts) + 1)
            )
            for token in tokens
        )
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == expected
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, tree.log10_probability(text, learn=False))
        )


def test_warc_round_trip_stores_large_duplicates_as_revisits_of_last_page(
    spark, data_dir
):
    expected = []
    for page_id, html in enumerate(HTMLS):
        payload = (html or "").encode()
        last_page_id = max(n for n, other in enumerate(HTMLS) if other == html)
        record_fields = (
            ("revisit", last_page_id)
            if len(payload) >= 1000 and page_id != last_page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    assert (
        sorted(map(tuple, queries.warc_round_trip(spark, data_dir).collect()))
        == expected
    )


def descend(doc_id, n_shards):
    """Return the shard selected by weighted rendezvous hashing (CRUSH straw2) at the region, rack and leaf levels."""

    def rendezvous_score(path, weight):
        hash_value = SPARK_HASH_SEED
        for part in (
            struct.pack("<q", doc_id),
            struct.pack("<q", DEFAULT_SEED),
            json.dumps(path).encode(),
        ):
            hash_value = xxhash.xxh64_intdigest(part, hash_value)
        return math.log(((hash_value >> 12) + 0.5) / 2**52) / weight

    leaves = [
        (f"region-{shard // 12}", f"rack-{shard // 4}", shard)
        for shard in range(n_shards)
    ]
    for depth in (1, 2, 3):
        best_path, _ = max(
            Counter(leaf[:depth] for leaf in leaves).items(),
            key=lambda child: rendezvous_score(*child),
        )
        leaves = [leaf for leaf in leaves if leaf[:depth] == best_path]
    return leaves[0][-1]


def test_hash_tree_shards_match_reference_rendezvous_hashing(spark, data_dir):
    expected = Counter(
        (doc_id, descend(doc_id, 24), descend(doc_id, 25))
        for doc_id in range(len(TEXTS))
    )
    assert (
        collect_row_counts(
            queries.hash_tree_shards(spark, data_dir), "doc_id", "shard", "grown_shard"
        )
        == expected
    )
