"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Among all document sampling rates that meet each source's target word count, those closest in relative entropy to a
uniform rate of 1 are `min(max_copies, exp(tilt * size))`, with one tilt per source. The tilts minimise a convex dual
whose gradient and Hessian are sums over documents, so each Newton step is one aggregation. The rates are then
rounded to integer copy counts while preserving the targets.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fieldfuse.functions.draws import DEFAULT_SEED, RandomDraws
from fieldfuse.llm.frames import Store, nest_rows, scratch, stored, unnest_rows
from fieldfuse.llm.words import word_count
from fieldfuse.operators.ranking import running_totals
from fieldfuse.runtime import checkpoint_to_shared_dir, task_count

MAX_NEWTON_STEPS = 100
TOLERANCE = 1e-4

# Per-source tables use a broadcast join up to this many rows, and a shuffle join above it.
MAX_BROADCAST_SOURCES = 100_000

JoinSources = Callable[[DataFrame, DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Build an expression that looks up weights by source name. A None key matches the null source."""
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return coalesce(*cases, lit(float(default)))


def cycled_weights(weights: Sequence[float]) -> Column:
    """Build an expression that assigns weights round-robin to sources in code point order, nulls last."""
    return get(
        lit([float(weight) for weight in weights]),
        (col("source_number") % len(weights)).cast("int"),
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the sampling plan, with one row per row of `docs`.

    The output columns are `doc_id`, `source`, `size` (in words), `source_size`, `target`, `rate` and integer `copies`.

    The budget is `budget_share` of the total word count, allocated to sources in proportion to `weight`. This is an
    expression over `source` and `source_number`, the source's zero-based index in code point order. Each target is
    capped at `max_copies` times the source's size, and the excess is redistributed to the other sources by weight.
    There is no limit on the number of sources.

    A null source is treated as its own source. Null or empty texts have size 0 and are kept once; long texts are
    counted in full. A source with weight 0 gets no copies. Rows with null or duplicate ids are included, and rows with
    the same id, source and text get the same copy count. Ties are broken by a seeded hash, so results are
    deterministic. Other columns are ignored, and empty input produces empty output.
    """
    plan = _build_mix_plan(docs, weight, budget_share, max_copies, seed)
    per_row = plan.withColumn("repeat", explode(sequence(lit(1), "rows")))
    return per_row.select(
        "unit.doc_id", "unit.source", "size", "source_size", "target", "rate", "copies"
    )


def mix_documents(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the mixed corpus, replicating each row of `docs` by its `plan_mix` copy count and keeping all columns."""
    copy_counts = (
        _build_mix_plan(docs, weight, budget_share, max_copies, seed)
        .filter("copies > 0")
        .select("unit", "copies")
    )
    sampled_docs = nest_rows(docs, _sampling_unit_key()).join(copy_counts, "unit")
    return unnest_rows(
        sampled_docs.withColumn("copy", explode(sequence(lit(1), "copies")))
    )


def _sampling_unit_key() -> Column:
    """Build the composite key of a sampling unit. Using a struct makes joins null-safe on its fields."""
    return struct("doc_id", "source", xxhash64("text").alias("text_hash")).alias("unit")


def _build_mix_plan(
    docs: DataFrame, weight: Column, budget_share: float, max_copies: int, seed: int
) -> DataFrame:
    if budget_share <= 0 or max_copies < 1:
        raise ValueError(
            "budget_share must be positive, and max_copies must be at least 1"
        )
    with scratch(docs.sparkSession) as store:
        unit_counts = docs.groupBy(
            _sampling_unit_key(), word_count("text").alias("size")
        ).agg(count("*").alias("rows"))
        units = store(
            unit_counts.withColumns(
                {"group": struct("unit.source"), "words": col("size") * col("rows")}
            )
        )
        sizes = store(units.groupBy("group", "size").agg(F.sum("words").alias("words")))
        sources = _allocate_targets(sizes, weight, budget_share, max_copies, store)
        n_partitions = max(1, math.ceil(sources.count() / MAX_BROADCAST_SOURCES))

        def join_sources(df: DataFrame, per_source: DataFrame) -> DataFrame:
            return df.join(
                broadcast(per_source) if n_partitions == 1 else per_source, "group"
            )

        tilts = _solve_tilts(sizes, sources, max_copies, join_sources, n_partitions)
        with_rates = join_sources(units, tilts).withColumn("rate", _rate(max_copies))
        rounded = store(
            _round_by_pareto_order(with_rates, max_copies, seed, join_sources)
        )
        adjusted = store(_fill_shortfall(rounded, max_copies, join_sources, store))
        return stored(_overshoot_if_closer(adjusted, max_copies, join_sources), "mix")


def _allocate_targets(
    sizes: DataFrame, weight: Column, budget_share: float, max_copies: int, store: Store
) -> DataFrame:
    """Allocate target word counts by water-filling: each source gets `level * weight` words, up to its cap."""
    sources = (
        sizes.groupBy("group")
        .agg(F.sum("words").alias("source_size"))
        .select("*", "group.source")
    )
    order = col("source").asc_nulls_last()
    partitioned = store(
        sources.repartitionByRange(order).withColumn("range", spark_partition_id())
    )
    numbered = running_totals(partitioned, [], col("range"), [order]).withColumn(
        "source_number", col("position") - 1
    )
    weight = greatest(weight.cast("double"), lit(0.0)).alias("weight")
    weighted = store(numbered.select("group", "source_size", weight))
    cap = col("source_size") * max_copies
    return weighted.withColumn(
        "target",
        least(cap, col("weight") * _solve_water_level(weighted, cap, budget_share)),
    )


def _solve_water_level(sources: DataFrame, cap: Column, budget_share: float) -> float:
    """Solve for the number of words per unit weight that exhausts the budget (based on Michelot, 1986).

    Dividing the remaining budget among the unsaturated sources gives a lower bound on the level. This is repeated
    until no further source reaches its cap, which takes a few aggregations and no sort.
    """
    level = 0.0
    while True:
        is_saturated = cap <= col("weight") * level
        # Decimal sums are independent of summation order, so results are exactly reproducible.
        total_words, saturated_words, unsaturated_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_saturated, cap).otherwise(0)),
            F.sum(when(~is_saturated, col("weight").cast("decimal(38, 20)"))),
        ).first()
        next_level = (
            (total_words * budget_share - saturated_words) / float(unsaturated_weight)
            if unsaturated_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _rate(max_copies: int) -> Column:
    exponent = col("tilt") * col("size")
    capped_rate = when(exponent < math.log(max_copies), exp(exponent)).otherwise(
        float(max_copies)
    )
    return when(col("weight") > 0, capped_rate).otherwise(0.0)


def _solve_tilts(
    sizes: DataFrame,
    sources: DataFrame,
    max_copies: int,
    join_sources: JoinSources,
    n_partitions: int,
) -> DataFrame:
    """Solve `log(expected words / target) = 0` for each source's tilt by Newton's method with a bisection fallback.

    Each document belongs to one source, so the dual's Hessian is diagonal and all sources are updated in parallel.
    """
    tilt = col("tilt")
    expected = col("expected")
    target = col("target")
    is_saturated = target >= col("source_size") * max_copies
    state = sources.withColumns(
        {
            "tilt": when(is_saturated, math.log(max_copies)).otherwise(0.0),
            "low": least(log(try_divide(target, "source_size")), lit(0.0)),
            "high": lit(math.log(max_copies)),
        }
    )
    expected_words = col("words") * _rate(max_copies)
    curvature = when(_rate(max_copies) < max_copies, expected_words * col("size"))
    converged = F.abs(expected - target) <= TOLERANCE * target
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    newton_tilt = tilt + log(try_divide(target, expected)) * try_divide(
        expected, "curvature"
    )
    # Cast to single precision to discard the low-order digits, which depend on summation order.
    next_tilt = (
        when(newton_tilt.between(low, high), newton_tilt)
        .otherwise((low + high) / 2)
        .cast("float")
    )
    updates = {
        "tilt": when(converged, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
    }

    for _ in range(MAX_NEWTON_STEPS):
        sums = (
            join_sources(sizes, state)
            .groupBy(state.columns)
            .agg(
                F.sum(expected_words).alias("expected"),
                F.sum(curvature).alias("curvature"),
            )
        )
        sums = checkpoint_to_shared_dir(sums.coalesce(n_partitions))
        if sums.filter(~converged).isEmpty():
            return sums.select(*sources.columns, "tilt")
        state = sums.withColumns(updates).select(state.columns)
    raise RuntimeError(f"the source tilts did not converge in {MAX_NEWTON_STEPS} steps")


def _round_by_pareto_order(
    units: DataFrame, max_copies: int, seed: int, join_sources: JoinSources
) -> DataFrame:
    """Floor all rates, then round them up in Pareto sampling order (Rosén, 1997) without exceeding the target."""

    def log_odds(probability: Column) -> Column:
        return log(probability / (1 - probability))

    fraction = least(greatest(col("rate") % 1, lit(1e-9)), lit(1 - 1e-9))
    priority = log_odds(RandomDraws(seed, "unit").uniform("rounding")) - log_odds(
        fraction
    )
    floored = units.withColumns({"copies": floor("rate"), "priority": priority})
    extra_words = when(col("copies") < max_copies, col("words")).otherwise(0)
    bucket = floor(col("priority") * task_count(units.sparkSession))
    with_totals = join_sources(
        running_totals(floored, ["group"], bucket, ["priority", "unit"], extra_words),
        _compute_shortfall(floored),
    )
    within_target = col("position") <= col("lacking")
    return with_totals.select(
        "unit",
        "group",
        "size",
        "rows",
        "words",
        "source_size",
        "target",
        "rate",
        "priority",
        (col("copies") + ((extra_words > 0) & within_target).cast("int")).alias(
            "copies"
        ),
        within_target.alias("had_turn"),
    )


def _fill_shortfall(
    rounded: DataFrame, max_copies: int, join_sources: JoinSources, store: Store
) -> DataFrame:
    """Greedily fill the shortfall left by rounding, which stops at the first document that would exceed the target.

    Shorter documents are added in priority order, wrapping around while any is below `max_copies`. Each pass selects
    the longest prefix of candidates that fits, then drops the candidates larger than the remaining shortfall.
    """
    copy_number = explode(sequence(lit(1), max_copies - col("copies")))
    candidates = join_sources(rounded, _compute_shortfall(rounded)).filter(
        f"copies < {max_copies} AND words BETWEEN 1 AND lacking"
    )
    candidates = candidates.withColumn("lap", copy_number).withColumn(
        "lap", col("lap") + col("had_turn").cast("int")
    )
    columns = "unit", "group", "words", "lap", "priority"
    candidates = store(candidates.select(*columns, "lacking"))
    extra_copies = rounded.select("unit").limit(0)
    bucket = struct("lap", floor(col("priority") * task_count(rounded.sparkSession)))
    while not candidates.isEmpty():
        with_totals = store(
            running_totals(
                candidates, ["group"], bucket, ["priority", "unit"], col("words")
            )
        )
        selected = with_totals.filter("position <= lacking")
        extra_copies = extra_copies.union(selected.select("unit"))
        shortfalls = selected.groupBy("group").agg(
            F.min(col("lacking") - col("position")).alias("lacking")
        )
        candidates = join_sources(
            with_totals.filter("position > lacking").select(*columns), shortfalls
        ).filter("words <= lacking")
    return _add_copies(rounded, extra_copies)


def _overshoot_if_closer(
    units: DataFrame, max_copies: int, join_sources: JoinSources
) -> DataFrame:
    """Add a copy of each source's shortest document below `max_copies`, if that brings it closer to its target."""
    below_cap = units.filter(f"copies < {max_copies} AND words > 0")
    candidates = join_sources(below_cap, _compute_shortfall(units)).filter(
        "words < 2 * lacking"
    )
    shortest = F.min(struct("words", "copies", "unit"))["unit"].alias("unit")
    plan = _add_copies(units, candidates.groupBy("group").agg(shortest))
    return plan.select(
        "unit", "size", "rows", "source_size", "target", "rate", "copies"
    )


def _add_copies(units: DataFrame, extra_copies: DataFrame) -> DataFrame:
    joined = units.join(extra_copies.groupBy("unit").count(), "unit", "left")
    return joined.withColumn(
        "copies", (col("copies") + coalesce("count", lit(0))).cast("int")
    ).drop("count")


def _compute_shortfall(units: DataFrame) -> DataFrame:
    return units.groupBy("group").agg(
        (F.max("target") - F.sum(col("copies") * col("words"))).alias("lacking")
    )
