"""Connected components of an edge table, using hooking and pointer jumping (after Shiloach and Vishkin, 1982)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from fieldfuse.llm.frames import Store, look_up


def connected_components(
    edges: DataFrame, store: Store, existing_components: DataFrame | None = None
) -> DataFrame:
    """Map each non-root `doc_id` to its `component_id`, the smallest id reachable through `left`-`right` edges.

    Pass a previous result as `existing_components` to update it incrementally. In each iteration, every component hooks
    onto its smallest neighbour, which halves the component count at least every two iterations. No task has to hold a
    whole component in memory.
    """
    roots = existing_components
    while True:
        if roots is not None:
            edges = map_to_component_id(
                map_to_component_id(edges, roots, "left", "right"),
                roots,
                "right",
                "left",
            )
        edges = edges.filter(col("left") != col("right"))
        edges = store(
            edges.select(
                greatest("left", "right").alias("left"),
                least("left", "right").alias("right"),
            )
        )
        parents = edges.groupBy(col("left").alias("doc_id")).agg(
            F.min("right").alias("component_id")
        )
        if roots is not None and edges.isEmpty():
            return roots
        roots = _compress_paths(
            store(parents if roots is None else roots.union(parents)), store
        )


def map_to_component_id(
    df: DataFrame, roots: DataFrame, id_column: str, salt_column: str
) -> DataFrame:
    """Replace each id in `id_column` with its component id. Skewed ids are salted by `salt_column`."""
    joined = look_up(df, roots.toDF(id_column, "root"), id_column, salt_column, "left")
    return joined.withColumn(id_column, coalesce("root", id_column)).select(df.columns)


def _compress_paths(parents: DataFrame, store: Store) -> DataFrame:
    """Point each id at its grandparent until all ids point at roots. Each iteration halves the tree depth."""
    while (
        not parents.select("component_id").intersect(parents.select("doc_id")).isEmpty()
    ):
        parents = store(map_to_component_id(parents, parents, "component_id", "doc_id"))
    return parents
