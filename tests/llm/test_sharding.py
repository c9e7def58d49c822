import re
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from fieldfuse.llm import queries
from fieldfuse.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
)
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)


def collect_shard_assignments(spark, old_shards, new_shards):
    return (
        spark.range(24_000)
        .select(shard_for_key("id", old_shards), shard_for_key("id", new_shards))
        .collect()
    )


def test_row_distribution_is_proportional_to_shard_weights(spark):
    shard_specs = [
        ("north", "a", 1),
        ("north", "a", 3),
        ("south", "a", 4),
        ("south", "b", 0),
    ]
    shards = [Shard(shard_id, *spec) for shard_id, spec in enumerate(shard_specs)]
    counts = Counter(
        shard for shard, _ in collect_shard_assignments(spark, shards, shards)
    )
    assert [counts[shard] / 24_000 for shard in range(4)] == pytest.approx(
        [1 / 8, 3 / 8, 1 / 2, 0], abs=0.01
    )


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    destinations = [
        after
        for before, after in collect_shard_assignments(
            spark, build_uniform_tree(24), build_uniform_tree(25)
        )
        if before != after
    ]
    assert set(destinations) == {24}
    assert len(destinations) == pytest.approx(24_000 / 25, rel=0.1)


def test_rows_move_only_into_the_subtrees_that_gained_weight(spark):
    tree = build_uniform_tree(24)
    for before, after in collect_shard_assignments(
        spark, tree, [replace(tree[0], weight=3), *tree[1:]]
    ):
        if before != after:
            assert after < (12 if before >= 12 else 4 if before >= 4 else 1)


def test_assigns_contiguous_slots_to_edge_case_rows(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows() * 3))
    sharded_df = assign_shards(docs_df, build_uniform_tree(3))
    slots_by_shard = defaultdict(list)
    shards_by_doc = defaultdict(set)
    for row in sharded_df.collect():
        slots_by_shard[row.shard].append(row.slot)
        shards_by_doc[row.doc_id].add(row.shard)
        assert row["key"] == row["a.b"] == "mine"
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_doc.values())
    assert collect_row_counts(sharded_df, "doc_id", "text") == collect_row_counts(
        docs_df, "doc_id", "text"
    )
    assert assign_shards(docs_df.limit(0), build_uniform_tree(3)).count() == 0


@pytest.mark.parametrize(
    "shards", [[], [Shard(0, "r", "k", 0)], [Shard(0, "r", "k"), Shard(0, "r", "l")]]
)
def test_rejects_invalid_shard_trees(spark, shards):
    with pytest.raises(ValueError):
        shard_for_key("id", shards)


def test_query_returns_metadata_for_every_document_without_python_udfs(
    spark, small_dir
):
    result_df = queries.hash_tree_shards(spark, small_dir)
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read_table(spark, small_dir, "documents").collect()
    }
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert collect_row_counts(result_df, "doc_id", "size", "text_crc32") == expected
    assert result_df.where("grown_shard NOT IN (shard, 24)").isEmpty()
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))
