"""Repair conversations so that user and assistant turns alternate, with an audit trail of the minimum-cost edits.

`plan_repairs` detects faults and computes the edits. `build_repair_report` and `apply_repairs` consume that plan.

Turns are aligned in segments of bounded length, and a typical conversation fits in one segment. A longer one is sorted
across multiple tasks and split into several segments. Each segment computes its transition cost between every pair of
grammar states. Composing these transitions hierarchically gives each segment its entry and exit states on the optimal
path for the whole conversation, so the result is identical to that of a single full-length alignment.
"""

import functools
import hashlib
import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    right,
    rtrim,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fieldfuse.functions.numeric import integer_divide
from fieldfuse.llm.frames import (
    Columns,
    Store,
    look_up,
    map_batches,
    scratch,
    stored,
    choose_task_count,
)
from fieldfuse.llm.turn_alignment import (
    BLANK,
    DUPLICATE,
    END,
    SOUND,
    START,
    TRUNCATED,
    Aligner,
    Alignment,
    SegmentTransition,
    EditCosts,
    find_best_paths,
    compose_transitions,
)
from fieldfuse.operators.ranking import running_totals
from fieldfuse.runtime import ship_package

SEGMENT_TURNS = 64
SEGMENTS_JOINED = 64
TURNS_PER_TASK = 100_000
DIGESTS_PER_BATCH = 10_000

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
ILLEGAL_PAIR_PATTERN = "(?!su|ua|au).(?=.)"

TURN_ORDER = ("turn", "role", "text")
TRANSITIONS_TYPE = "array<struct<before: string, after: string, cost: bigint, rank: int, n_turns: bigint>>"
SEGMENT_STATES_TYPE = "array<struct<before: string, after: string, first_turn: bigint>>"


def plan_repairs(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Compute each conversation's faults and minimum-cost edits from `conv_id`, `turn`, `role` and `text`.

    Rows are ordered by `turn` (nulls first), with ties broken by role and text. A row is blank if its text is null or
    whitespace, otherwise a duplicate if its role and text appeared earlier, otherwise truncated if it lacks
    sentence-ending punctuation. Blank and duplicate rows are deleted, which removes all repeats. Roles are matched by
    their first letter; a null role is treated as empty and never matches. Cost ties are broken by the smallest audit
    string. Texts and conversations are processed in full regardless of length. Rows with a null `conv_id` and extra
    columns are ignored. Empty input produces empty output.
    """
    ship_package(turns.sparkSession)
    filled_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    df = turns.select("conv_id", col("turn").cast("bigint"), *filled_cols).where(
        "conv_id IS NOT NULL"
    )
    with scratch(turns.sparkSession) as store:
        long_convs = store(
            df.groupBy("conv_id").count().where(col("count") > SEGMENT_TURNS)
        )
        n_long_rows, max_turns = long_convs.agg(F.sum("count"), F.max("count")).first()
        if n_long_rows:
            with_counts = look_up(
                df.withColumn("salt", F.hash(*TURN_ORDER)),
                long_convs,
                "conv_id",
                "salt",
                "left",
            )
            split_segments = store(
                _aggregate_segments(
                    _assign_segments(
                        with_counts.where("count IS NOT NULL").select(df.columns),
                        n_long_rows,
                        store,
                    )
                )
            )
            transitions_udf = _make_row_udf(
                lambda *codes: Aligner(*codes, costs).crossings(), TRANSITIONS_TYPE
            )
            transitions = split_segments.select(
                "conv_id",
                "segment",
                transitions_udf("initials", "faults").alias("crossings"),
            )
            with_states = split_segments.join(
                _resolve_segment_states(
                    transitions, -(-max_turns // SEGMENT_TURNS), store
                ),
                ["conv_id", "segment"],
            )
            segments = _build_unsplit_segments(
                with_counts.where("count IS NULL")
            ).unionByName(with_states)
        else:
            segments = _build_unsplit_segments(df)
        align_udf = _make_row_udf(
            functools.partial(_align, costs), "cost bigint, audit string, target string"
        )
        return stored(
            segments.withColumn(
                "edits", align_udf("initials", "faults", "before", "after")
            ),
            "repairs",
        )


def build_repair_report(plan: DataFrame) -> DataFrame:
    """Return one row per conversation with its fault counts, repair `cost` and `audit` string.

    `gaps` counts missing turn numbers; `blank`, `duplicate` and `truncated` count rows; and `illegal` counts adjacent
    turns with an invalid role transition.
    """
    turn_numbers = plan.select("conv_id", explode("turns.turn").alias("turn")).groupBy(
        "conv_id"
    )
    span = F.max("turn").cast("decimal(20)") - F.min("turn") + 1
    gaps = turn_numbers.agg(
        coalesce(span - count_distinct("turn"), lit(0)).try_cast("bigint").alias("gaps")
    )
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    sorted_segments = sort_array(
        collect_list(struct("segment", "initials", "edits.audit"))
    )
    initials = array_join(sorted_segments["initials"], "")
    edits = plan.groupBy("conv_id").agg(
        *(
            F.sum(regexp_count("faults", lit(code))).alias(name)
            for name, code in fault_codes.items()
        ),
        regexp_count(initials, lit(ILLEGAL_PAIR_PATTERN))
        .cast("bigint")
        .alias("illegal"),
        F.sum("edits.cost").alias("cost"),
        array_join(sorted_segments["audit"], "").alias("audit"),
    )
    return gaps.join(edits, "conv_id")


def apply_repairs(plan: DataFrame) -> DataFrame:
    """Apply the planned edits, returning `conv_id`, zero-based `turn`, `role`, `text`, `edit` and `source_turn`.

    `edit` is K, R or I. An inserted turn has empty text and a null `source_turn`.
    """
    steps_sql = """filter(
        transform(regexp_extract_all(edits.audit, '.', 0), (edit, at) -> struct(
            edit, if(edit = 'I', NULL, turns[length(replace(left(edits.audit, at), 'I'))]) AS source
        )),
        step -> step.edit != 'D'
    )"""
    exploded = plan.select(
        "conv_id",
        "first_turn",
        "edits.target",
        posexplode(expr(steps_sql)).alias("place", "step"),
    )
    new_role = when(expr("substr(target, place + 1, 1)") == "u", "user").otherwise(
        "assistant"
    )
    return exploded.select(
        "conv_id",
        (col("first_turn") + col("place")).alias("turn"),
        when(col("step.edit") == "K", col("step.source.role"))
        .otherwise(new_role)
        .alias("role"),
        coalesce("step.source.text", lit("")).alias("text"),
        "step.edit",
        col("step.source.turn").alias("source_turn"),
    )


def hash_transcripts(turns: DataFrame) -> DataFrame:
    """Compute the `sha256` of the newline-joined `role:text` lines for each `conv_id` from `apply_repairs`.

    SHA-256 cannot be merged from partial results, so each conversation streams through one task without being buffered.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        records = (
            record
            for batch in batches
            for record in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist())
        )
        for conv_id, group in itertools.groupby(records, key=lambda record: record[0]):
            digest = hashlib.sha256(next(group)[1])
            for _, line in group:
                digest.update(b"\n" + line)
            yield conv_id, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in itertools.batched(iter_digests(batches), DIGESTS_PER_BATCH):
            yield dict(zip(("conv_id", "sha256"), zip(*chunk)))

    lines = turns.select(
        "conv_id", "turn", concat_ws(":", "role", "text").cast("binary").alias("line")
    )
    schema = f"conv_id {lines.dtypes[0][1]}, sha256 string"
    return map_batches(
        lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn"),
        hash_partition,
        schema,
    )


def _build_unsplit_segments(df: DataFrame) -> DataFrame:
    # Repartition first: map-side aggregation of turns would not reduce the shuffle size.
    partitioned = df.repartition("conv_id").withColumns(
        {"segment": lit(0).cast("bigint"), "seen": lit(False)}
    )
    return _with_start_end_states(_aggregate_segments(partitioned))


def _with_start_end_states(segments: DataFrame) -> DataFrame:
    return segments.withColumns(
        {"before": lit(START), "after": lit(END), "first_turn": lit(0).cast("bigint")}
    )


def _aggregate_segments(df: DataFrame) -> DataFrame:
    """Collect the sorted `turns`, `initials` and `faults` of each `segment`. `seen` flags known duplicates."""
    last_char = right(rtrim("text", lit(WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", BLANK)
        .when(col("seen"), DUPLICATE)
        .when(last_char.isin(*SENTENCE_ENDS), SOUND)
    )
    turns = sort_array(
        collect_list(struct(*TURN_ORDER, fault.otherwise(TRUNCATED).alias("fault")))
    )
    is_duplicate = "exists(slice(turns, 1, at), earlier -> earlier.role = turn.role AND earlier.text = turn.text)"
    faults = f"transform(turns, (turn, at) -> if(turn.fault != '{BLANK}' AND {is_duplicate}, '{DUPLICATE}', turn.fault))"
    initials = "transform(turns.role, role -> if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?'))"
    segments = df.groupBy("conv_id", "segment").agg(turns.alias("turns"))
    return segments.selectExpr(
        "*",
        f"array_join({initials}, '') AS initials",
        f"array_join({faults}, '') AS faults",
    )


def _assign_segments(df: DataFrame, n_rows: int, store: Store) -> DataFrame:
    """Add each row's `segment` and a `seen` flag for whether its role and text appear in an earlier segment."""
    with_ids = store(df.withColumn("row_id", monotonically_increasing_id()))
    n_tasks = choose_task_count(df.sparkSession, n_rows, TURNS_PER_TASK)
    partitioned = with_ids.repartitionByRange(n_tasks, "conv_id", *TURN_ORDER, "row_id")
    partitioned = store(partitioned.withColumn("range", spark_partition_id()))
    segmented = store(
        running_totals(
            partitioned, ["conv_id"], col("range"), [*TURN_ORDER, "row_id"]
        ).withColumns(
            {
                "segment": integer_divide(col("position") - 1, SEGMENT_TURNS),
                "content": sha2(to_json(struct("conv_id", "role", "text")), 256),
            }
        )
    )
    segment_spans = segmented.groupBy("content").agg(
        F.min("segment").alias("first"), F.max("segment").alias("last")
    )
    with_spans = look_up(
        segmented,
        store(segment_spans.where("first < last")),
        "content",
        "row_id",
        "left",
    )
    return with_spans.withColumn("seen", col("first") < col("segment"))


def _resolve_segment_states(
    transitions: DataFrame, max_segments: int, store: Store
) -> DataFrame:
    """Derive each segment's `before` and `after` states and `first_turn` index from its transitions (`crossings`)."""
    if max_segments == 1:
        return _with_start_end_states(transitions.drop("crossings"))
    sorted_transitions = sort_array(collect_list(struct("segment", "crossings")))[
        "crossings"
    ].alias("parts")
    groups = transitions.groupBy(
        "conv_id", integer_divide(col("segment"), SEGMENTS_JOINED).alias("group")
    ).agg(sorted_transitions)
    groups = store(groups.withColumnRenamed("group", "segment"))
    composed = _make_row_udf(
        lambda parts: compose_transitions(_parse_transitions(parts)), TRANSITIONS_TYPE
    )("parts").alias("crossings")
    parent_states = _resolve_segment_states(
        groups.select("conv_id", "segment", composed),
        -(-max_segments // SEGMENTS_JOINED),
        store,
    )
    best_path = _make_row_udf(_trace_best_path, SEGMENT_STATES_TYPE)(
        "parts", "before", "after", "first_turn"
    )
    child_states = groups.join(parent_states, ["conv_id", "segment"]).select(
        "conv_id", "segment", posexplode(best_path)
    )
    return child_states.select(
        "conv_id",
        (col("segment") * SEGMENTS_JOINED + col("pos")).alias("segment"),
        "col.*",
    )


def _trace_best_path(
    parts: list[list[dict]], before: str, after: str, first_turn: int
) -> list[tuple]:
    path = find_best_paths(_parse_transitions(parts), before)[after]
    first_turns = itertools.accumulate(
        (transition.n_turns for transition in path), initial=first_turn
    )
    return [
        (transition.before, transition.after, turn)
        for transition, turn in zip(path, first_turns)
    ]


def _parse_transitions(parts: list[list[dict]]) -> list[list[SegmentTransition]]:
    return [[SegmentTransition(**transition) for transition in part] for part in parts]


@functools.lru_cache(maxsize=65_536)
def _align(
    costs: EditCosts, initials: str, faults: str, before: str, after: str
) -> Alignment:
    """Align one segment. Cached because most conversations share a few role and fault patterns."""
    return Aligner(initials, faults, costs).align(before, after)


def _make_row_udf(func: Callable, return_ddl: str) -> Callable[..., Column]:
    """Wrap a row-wise function as an Arrow UDF. These UDFs receive only letter codes and costs, never turn text."""
    result_type = to_arrow_type(DataType.fromDDL(return_ddl))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(column.to_pylist() for column in columns)), result_type
        )

    return arrow_udf(apply, return_ddl)
