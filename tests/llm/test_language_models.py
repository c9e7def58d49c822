import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from fieldfuse.llm import key_tables
from fieldfuse.llm.context_tree import score_documents
from fieldfuse.llm.unigram import unigram_scores
from tests.llm.corpus import (
    documents,
    split_lowercase_words,
    make_edge_case_rows,
    make_prose,
    make_document_rows,
    with_clashing_columns,
)


class SequentialTree:
    """Reference context-tree weighting model that updates each node's odds against its children one bit at a time."""

    def __init__(self, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_odds = defaultdict(float)

    def log10_probability(self, text, learn):
        data = (
            "\n" * self.depth
            + "".join(f"{word} " for word in split_lowercase_words(text))
            + "\n"
        ).encode()
        total = 0.0
        for offset in range(self.depth, len(data)):
            bits = f"{data[offset]:08b}"
            for bit_index, bit in enumerate(map(int, bits)):
                total += math.log10(
                    self.chance(
                        bits[:bit_index], data[offset - self.depth : offset], bit, learn
                    )
                )
        return total

    def chance(self, bit_prefix, context, bit, learn):
        weighted_prob = None
        for start in range(self.depth + 1):
            node = bit_prefix, context[start:]
            node_prob = (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            weighted_prob = node_prob if weighted_prob is None else weighted_prob
            node_weight = 1 / (1 + math.exp(min(-self.log_odds[node], 700)))
            if learn:
                self.counts[node][bit] += 1
                self.log_odds[node] += math.log(node_prob / weighted_prob)
            weighted_prob = node_weight * node_prob + (1 - node_weight) * weighted_prob
        return weighted_prob


def is_held_out(doc_id):
    return doc_id is not None and doc_id % 2 == 0


def sort_rows(rows):
    return sorted(rows, key=lambda row: (row[0] or 0, row[0] is None, row[-1]))


@pytest.mark.parametrize(("depth", "max_broadcast_keys"), [(2, 10**6), (4, 20)])
def test_scores_match_sequential_reference(
    spark, monkeypatch, depth, max_broadcast_keys
):
    monkeypatch.setattr(key_tables, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 10_000]
    tree = SequentialTree(depth)
    for doc_id, text, *_ in rows:
        if not is_held_out(doc_id):
            tree.log10_probability(text, learn=True)
    expected = sort_rows(
        (doc_id, tree.log10_probability(text, learn=False)) for doc_id, text, *_ in rows
    )
    scores = score_documents(
        with_clashing_columns(documents(spark, rows)), col("doc_id") % 2 == 0, depth
    )
    assert sort_rows(map(tuple, scores.select("doc_id", "score").collect())) == [
        pytest.approx(row) for row in expected
    ]


def test_held_out_prose_has_fewer_bits_per_byte_than_reversed_text(spark):
    rows = make_document_rows(
        [make_prose(0, 30_000), make_prose(1, 30_000), make_prose(1, 30_000)[::-1]]
    )
    scores = {
        row.doc_id: row
        for row in score_documents(documents(spark, rows), col("doc_id") > 0).collect()
    }
    assert scores[1].n_bytes == len(rows[1][1]) + 2
    assert scores[1].bits_per_byte < 2.5 < 5 < scores[2].bits_per_byte


@pytest.mark.parametrize("texts", [[], ["ab", None]])
def test_untrained_model_scores_eight_bits_per_byte(spark, texts):
    docs = documents(spark, make_document_rows(texts))
    scores = score_documents(docs, lit(True)).collect()
    assert [row.bits_per_byte for row in scores] == pytest.approx([8] * len(texts))
    assert [row.base_score for row in unigram_scores(docs, lit(True)).collect()] == [
        0
    ] * len(texts)


def test_unigram_scores_match_reference_on_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(key_tables, "MAX_BROADCAST_KEYS", 20)
    tokenized_docs = [
        (doc_id, [*split_lowercase_words(text), None])
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    train_counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )

    def build_expected_row(doc_id, tokens):
        score = sum(
            math.log10(
                (train_counts[token] + 1)
                / (train_counts.total() + len(train_counts) + 1)
            )
            for token in tokens
        )
        return (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in train_counts for token in tokens),
            train_counts.total(),
            score,
        )

    scores = unigram_scores(
        with_clashing_columns(documents(spark, make_edge_case_rows())),
        col("doc_id") % 2 == 0,
    )
    expected = sort_rows(build_expected_row(*row) for row in tokenized_docs)
    assert sort_rows(map(tuple, scores.collect())) == list(map(pytest.approx, expected))
