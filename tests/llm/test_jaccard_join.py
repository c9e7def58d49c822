import itertools
import random
from collections import Counter

import pytest

from fieldfuse.llm import frames, jaccard_join, queries
from fieldfuse.llm.components import connected_components
from fieldfuse.llm.jaccard_join import (
    SimilaritySettings,
    count_links,
    drop_near_duplicates,
    similar_groups,
)
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    apply_random_edits,
    split_lowercase_words,
    make_edge_case_rows,
    make_prose,
    make_document_rows,
    texts_by_id,
    with_clashing_columns,
)


def shingles(text, width):
    words = split_lowercase_words(text)
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def brute_force_components(rows, similarity=SimilaritySettings()):
    shingle_sets = {
        i: set(map(hash, shingles(text, similarity.shingle_words)))
        for i, text in texts_by_id(rows).items()
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left, a), (right, b) in itertools.combinations(shingle_sets.items(), 2):
        if (overlap := len(a & b)) and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    null_id_rows = [
        (None, len(shingles(row[1], similarity.shingle_words)), None)
        for row in rows
        if row[0] is None
    ]
    return Counter(
        [
            (doc_id, len(shingle_sets[doc_id]), min(component))
            for doc_id, component in components.items()
        ]
        + null_id_rows
    )


def collect_components(df):
    return collect_row_counts(df, "doc_id", "n_shingles", "component_id")


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(400)]
    overlapping_texts = [
        " ".join(words[start : start + 100])
        for start in random.Random(1).sample(range(0, 300, 10), 30)
    ]
    boundary_texts = [
        "a b c d e f g h",
        "A B C D E F G",
        "a b c d e f",
        "x y",
        "X\ty",
        "y x",
    ]
    rows = (
        make_document_rows(overlapping_texts + boundary_texts) + make_edge_case_rows()
    )
    docs_df = with_clashing_columns(documents(spark, rows))
    expected = brute_force_components(rows)
    assert {(29, 96, 0), (31, 3, 30), (32, 2, 32), (34, 1, 33), (35, 1, 35)} <= set(
        expected
    )
    assert collect_components(similar_groups(docs_df)) == expected

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _, component_id in expected if doc_id == component_id
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(), SimilaritySettings(shingle_words=2, percent=85)],
)
def test_large_duplicate_clusters_near_threshold_match_brute_force(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(jaccard_join, "TILE_SIDE", 20)
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    texts = [
        apply_random_edits(make_prose(n % 3, 60 + n % 7), n, 1 + n % 4)
        for n in range(400)
    ] + [make_prose(7, 40)] * 200
    rows = make_document_rows(random.Random(2).sample(texts, len(texts)))
    expected = brute_force_components(rows, similarity)
    assert 20 < len({component_id for _, _, component_id in expected}) < 380
    assert (
        collect_components(similar_groups(documents(spark, rows), similarity))
        == expected
    )


def test_bucket_with_many_components_avoids_all_pairs_verification(spark, monkeypatch):
    # Two of these texts match only if their unique words are at the same position.
    def make_variant(doc_id):
        return " ".join(
            f"own{doc_id}" if position == 10 + doc_id % 20 else f"w{position}"
            for position in range(40)
        )

    original_verify = jaccard_join._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    components = collect_components(
        similar_groups(
            documents(spark, make_document_rows(list(map(make_variant, range(6000)))))
        )
    )
    assert components == Counter((doc_id, 36, doc_id % 20) for doc_id in range(6000))
    assert sum(pair_counts) < 30_000


def test_count_links_includes_near_and_exact_duplicates(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SIDE", 20)
    texts = [apply_random_edits(make_prose(n % 2, 80), n, n % 3) for n in range(120)]
    rows = make_document_rows(texts + texts[:10]) + make_edge_case_rows()
    shingle_sets = {
        doc_id: shingles(text, 5) for doc_id, text in texts_by_id(rows).items()
    }
    expected = dict.fromkeys([*shingle_sets, None], 0)
    for (doc_id, a), (_, b) in itertools.permutations(shingle_sets.items(), 2):
        expected[doc_id] += bool(a) and 7 * len(a & b) >= 3 * (len(a) + len(b))
    assert len(set(expected.values())) > 5
    assert (
        dict(count_links(documents(spark, rows)).select("doc_id", "n_links").collect())
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_long_path_with_shuffled_ids_forms_single_component(spark):
    path = random.Random(3).sample(range(200), 200)
    with frames.scratch(spark) as checkpoint:
        components_df = connected_components(
            spark.createDataFrame(itertools.pairwise(path), "left long, right long"),
            checkpoint,
        )
        assert sorted(map(tuple, components_df.collect())) == [
            (doc_id, 0) for doc_id in range(1, 200)
        ]


def test_query_matches_brute_force(spark, small_dir):
    rows = queries.read_table(spark, small_dir, "documents").collect()
    assert collect_components(
        queries.jaccard_join(spark, small_dir)
    ) == brute_force_components(rows)
