"""Weighted rendezvous hashing over regions, racks and shards (straw buckets in Weil et al., "CRUSH", 2006).

At each level of the tree, every child is scored by hashing the row's key with the child's name and scaling by its
subtree weight. The highest-scoring child is selected. Scores are independent of siblings, so when weights change, rows
move only into subtrees that gained weight or out of those that lost weight, never between two unchanged siblings.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, from_json, lit, log, struct, transform

from fieldfuse.functions.draws import DEFAULT_SEED, RandomDraws
from fieldfuse.llm.frames import nest_rows, unnest_rows
from fieldfuse.operators.ranking import shuffled_positions

LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. It receives rows in proportion to `weight`; a weight of 0 drains it."""

    shard: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0 and assigned sequentially to racks and regions.

    Adding a shard that starts a new region, such as the 25th by default, moves rows only into that shard. Adding any
    other shard moves rows into its region, where they are rebalanced evenly across the shards.
    """
    racks = [shard // shards_per_rack for shard in range(n_shards)]
    return [
        Shard(shard, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for shard, rack in enumerate(racks)
    ]


def shard_for_key(
    key: Column | str, shards: Sequence[Shard], seed: int = DEFAULT_SEED
) -> Column:
    """Return the shard number for `key`. Null keys are assigned like any other value."""
    if len({shard.shard for shard in shards}) < len(shards):
        raise ValueError("shard numbers must be unique")
    if any(shard.weight < 0 for shard in shards) or not any(
        shard.weight for shard in shards
    ):
        raise ValueError("shard weights must not be negative, and one must be positive")

    node_type = "struct<name: string, weight: double, shard: int>"
    for _ in LEVELS:
        node_type = (
            f"struct<name: string, weight: double, children: array<{node_type}>>"
        )
    draws = RandomDraws(seed, key)

    def score_child(child: Column) -> Column:
        return struct(
            (log(draws.uniform(child["name"])) / child["weight"]).alias("straw"),
            child.alias("node"),
        )

    node = from_json(
        lit(
            json.dumps(_build_subtree([shard for shard in shards if shard.weight], ()))
        ),
        node_type,
    )
    for _ in LEVELS:
        node = array_max(transform(node["children"], score_child))["node"]
    return node["shard"]


def assign_shards(
    df: DataFrame,
    shards: Sequence[Shard],
    key: str = "doc_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `shard` and `slot`, a zero-based, contiguous index within the shard in deterministically shuffled order.

    Assignment depends only on `key`, so texts may be null, empty or of any length. Rows with duplicate or null keys
    share a shard but get distinct slots. Other columns are preserved unless named `shard` or `slot`. Empty input
    produces empty output. Each shard's slots are computed across many buckets rather than in a single task.
    """
    sharded = nest_rows(
        df, col(key).alias("key"), shard_for_key(key, shards, seed).alias("shard")
    )
    ranked = shuffled_positions(sharded, ["shard"], "key", seed, "slot")
    return unnest_rows(ranked.withColumn("slot", col("position") - 1), "shard", "slot")


def _build_subtree(shards: Sequence[Shard], path: tuple) -> dict:
    node = {"name": json.dumps(path), "weight": sum(shard.weight for shard in shards)}
    if len(path) == len(LEVELS):
        return node | {"shard": path[-1]}
    branches = defaultdict(list)
    for shard in shards:
        branches[getattr(shard, LEVELS[len(path)])].append(shard)
    return node | {
        "children": [
            _build_subtree(child_shards, (*path, name))
            for name, child_shards in branches.items()
        ]
    }
