import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from fieldfuse.llm import lexical_search
from fieldfuse.llm.lexical_search import Bm25, rank_documents
from fieldfuse.llm.term_automaton import TermAutomaton
from tests.llm.corpus import (
    LOWER_A_TO_Z,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    make_edge_case_rows,
    make_prose,
    make_document_rows,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").translate(LOWER_A_TO_Z),
    )


def reference_ranking(rows, items, k, saturation=20, length_norm_percent=50):
    doc_term_counts = [
        (row[0], Counter(terms(row[1]))) for row in rows if terms(row[1])
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text))

    def score(counts, item_terms):
        norm = (
            100
            - length_norm_percent
            + length_norm_percent * counts.total() * n_docs // n_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + saturation * norm))
            for term in item_terms & counts.keys()
        )

    ranking = Counter()
    for item_id, item_terms in terms_by_item.items():
        scored = [
            (doc_id, score(counts, item_terms)) for doc_id, counts in doc_term_counts
        ]
        top_k = sorted(
            scored,
            key=lambda pair: (-pair[1], math.inf if pair[0] is None else pair[0]),
        )[:k]
        ranking.update(
            (item_id, rank, *pair) for rank, pair in enumerate(top_k, 1) if pair[1]
        )
    return ranking


def collect_ranking(ranking):
    return collect_row_counts(ranking, "item_id", "rank", "doc_id", "score")


def test_terms_match_only_at_word_boundaries():
    texts = pa.array(
        ["cat", None, "concat cats CAT,cat_cat", "", "café caf é cat É", "ca\nt"]
    )
    counts = TermAutomaton(["cat", "café", "é"]).count(texts)
    assert list(zip(counts.texts, counts.terms, counts.counts)) == [
        (0, 0, 1),
        (2, 0, 3),
        (4, 1, 1),
    ]
    assert counts.lengths.tolist() == [1, 0, 5, 0, 4, 2]


def test_ranking_matches_brute_force_on_edge_case_rows_and_ties(spark):
    rows = make_edge_case_rows() + make_document_rows(
        [make_prose(n % 25, 40 + n % 25) for n in range(150)]
    )
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, make_prose(3, 9)),
        (50, make_prose(904, 50)),
        (None, "tock"),
        (51, "unheard"),
    ]
    docs = documents(spark, rows)
    items_df = spark.createDataFrame(items, ITEM_SCHEMA)
    ranking = rank_documents(
        with_clashing_columns(docs), with_clashing_columns(items_df)
    )
    assert ranking.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_ranking(ranking) == reference_ranking(rows, items, 50)


def test_ranking_matches_brute_force_with_small_item_blocks_and_custom_settings(
    spark, monkeypatch
):
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK_BYTES", 300)
    rows = make_document_rows([make_prose(n % 40, 60) for n in range(400)])[::-1]
    items = [(f"question {n}", make_prose(n, 12)) for n in range(10)]
    items_df = spark.createDataFrame(items, "item_id string, text string")
    ranking = rank_documents(documents(spark, rows), items_df, 3, Bm25(12, 75))
    assert collect_ranking(ranking) == reference_ranking(rows, items, 3, 12, 75)


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, "one")]), (["one"], []), ([None, "..."], [(1, "one")])],
)
def test_empty_corpus_or_items_return_no_rows(spark, texts, items):
    assert (
        rank_documents(
            documents(spark, make_document_rows(texts)),
            spark.createDataFrame(items, ITEM_SCHEMA),
        ).count()
        == 0
    )
