"""Repair conversations so that user and assistant alternate after an optional system turn.

Turns are collected into *blocks* of bounded size, and only each block's shape (one character per
turn) is passed to the aligner in :mod:`pairstats.llm.alignment`. Almost every conversation fits in
one block and needs one shuffle. Longer ones are range-partitioned, sorted and split into blocks
across the cluster. The blocks' entry and exit states are then resolved by a bottom-up and a
top-down pass over a tree of blocks, so the edits match those of a single global alignment.
"""

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    ifnull,
    left,
    lit,
    make_valid_utf8,
    right,
    rtrim,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from pairstats.llm.alignment import (
    EDIT_COSTS,
    DELETE,
    END,
    INSERT,
    KEEP,
    START,
    TRUNCATION_COST,
    UNUSABLE,
    Aligner,
    compose_transitions,
    find_best_route,
)
from pairstats.llm.documents import (
    limit_arrow_batch_size,
    pack_row,
    read_input,
    text_key,
    unpack_rows,
    sanitized_text,
)
from pairstats.operators.columns import aggregate
from pairstats.operators.ranking import with_position
from pairstats.operators.skew import lookup_join
from pairstats.sources.scratch import materialize

TURNS_PER_BLOCK = 256

FAULTS = ("blank", "duplicate", "truncated")
COUNTERS = ("gaps", *FAULTS, "illegal", "cost")

_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_WHITE_SPACE = " \t\n\v\f\r"
_SORT_PREFIX_LENGTH = 64
_REPORT_BATCH_ROWS = 1024


def _apply_batch_udf(
    func_factory: Callable[[], Callable], return_type: str, *columns: str
) -> Column:
    """Apply a row-wise function to the columns, calling ``func_factory`` once per Arrow batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(func_factory(), *(array.to_pylist() for array in arrays)), arrow_type
        )

    return arrow_udf(apply, return_type).asNondeterministic()(*columns)


def _prepare_turns(df: DataFrame) -> DataFrame:
    """Pack each ``row`` and add a non-null ``chat`` key, sort key ``rank`` and row-level ``fault``."""
    chat_key = ifnull(concat(lit("+"), col("conv_id").cast("string")), lit(""))
    role = ifnull(col("role").cast("string"), lit(""))
    text = sanitized_text()
    dedup_key = text_key(concat_ws(":", F.hex(chat_key), F.hex(role), text))
    sort_key = struct(
        "turn", role.alias("role"), left(text, lit(_SORT_PREFIX_LENGTH)), dedup_key
    )
    last_char = right(rtrim(text, lit(_WHITE_SPACE)), lit(1))
    fault = when(last_char == "", "blank").when(
        ~last_char.isin(".", "!", "?"), "truncated"
    )
    return df.select(
        pack_row(df),
        chat_key.alias("chat"),
        sort_key.alias("rank"),
        fault.alias("fault"),
    )


def _collect_blocks(turns: DataFrame) -> DataFrame:
    """Collect each block's sorted ``turns`` and ``shape``, flagging duplicates within the block.

    ``last`` is the index of the conversation's last block.
    """
    comparator = "(a, b) -> CASE WHEN a.rank < b.rank THEN -1 WHEN a.rank > b.rank THEN 1 ELSE 0 END"
    sorted_turns_expr = (
        f"array_sort(collect_list(struct(row, rank, fault)), {comparator}) AS turns"
    )
    is_duplicate = "turn.fault IS DISTINCT FROM 'blank' AND array_position(keys, turn.rank.key) <= i"
    flagged_turn_expr = f"""struct(turn.row, left(turn.rank.role, 1) AS initial,
        if({is_duplicate}, 'duplicate', turn.fault) AS fault)"""
    role_code_expr = "if(turn.initial IN ('s', 'u', 'a'), turn.initial, 'x')"
    shape_codes_expr = f"""transform(turns, turn -> CASE WHEN turn.fault IS NULL THEN {role_code_expr}
        WHEN turn.fault = 'truncated' THEN upper({role_code_expr}) ELSE '{UNUSABLE}' END)"""
    return (
        aggregate(turns, ["chat", "block", "last"], sorted_turns_expr)
        .selectExpr(
            "chat",
            "block",
            "last",
            "inline(array(struct(turns, turns.rank.key AS keys)))",
        )
        .selectExpr(
            "chat",
            "block",
            "last",
            f"transform(turns, (turn, i) -> {flagged_turn_expr}) AS turns",
        )
        .selectExpr(
            "*",
            f"array_join({shape_codes_expr}, '') || if(block = last, '{END}', '') AS shape",
        )
    )


def _split_into_blocks(turns: DataFrame, block_size: int) -> DataFrame:
    """Assign a ``block`` to each turn of the long conversations and flag duplicates across blocks."""
    # ``lot`` is a tiebreaker that lets a range boundary fall between equal rows. It is materialized
    # so that task retries produce the same order.
    turns = materialize(
        turns.selectExpr("*", "monotonically_increasing_id() AS lot", "0 AS whole")
    )
    positioned = with_position(turns, ["whole"], ["chat", "rank", "lot"]).selectExpr(
        "*", "rank.key"
    )
    count_expr = "count(*) AS key_rows"
    chat_stats = materialize(
        aggregate(positioned, ["chat"], "min(position) AS first", count_expr)
    )
    key_stats = aggregate(positioned, ["key"], "min(position) AS earliest", count_expr)
    duplicate_keys = materialize(key_stats.where("key_rows > 1"))
    positioned = lookup_join(
        positioned,
        duplicate_keys.drop("key_rows"),
        ["key"],
        "left",
        key_sizes=duplicate_keys,
    )
    return lookup_join(
        positioned, chat_stats, ["chat"], key_sizes=chat_stats
    ).selectExpr(
        "row",
        "chat",
        "struct(position, rank.role, key) AS rank",
        "if(fault IS DISTINCT FROM 'blank' AND earliest < position, 'duplicate', fault) AS fault",
        f"(position - first) DIV {block_size} AS block",
        f"(key_rows - 1) DIV {block_size} AS last",
    )


def _with_default_boundary_states(blocks: DataFrame) -> DataFrame:
    return blocks.withColumns({"entry": lit(START), "exit": lit(END)})


def _resolve_boundary_states(blocks: DataFrame, fan_in: int) -> DataFrame:
    """Resolve each block's ``entry`` and ``exit`` states from its JSON transitions in ``ways``.

    Groups of ``fan_in`` blocks are merged recursively until each conversation is a single block,
    whose boundary states are known.
    """
    sorted_transitions_expr = (
        "array_join(sort_array(collect_list(struct(block, ways))).ways, ',')"
    )
    grouped = blocks.selectExpr(
        "*", f"block DIV {fan_in} AS joint", f"last DIV {fan_in} AS last_joint"
    )
    parents = aggregate(
        grouped,
        ["chat", "joint", "last_joint"],
        f"'[' || {sorted_transitions_expr} || ']'",
    )
    parents = materialize(parents.toDF("chat", "block", "last", "pieces"))
    resolved = _with_default_boundary_states(parents.where("last = 0"))
    unresolved = parents.where("last > 0")

    def merge_transitions(transitions_json: str) -> str:
        return json.dumps(compose_transitions(json.loads(transitions_json)))

    def resolve_children(
        transitions_json: str, entry_state: str, exit_state: str
    ) -> list[tuple[str, str]]:
        return find_best_route(json.loads(transitions_json), entry_state, exit_state)

    if not unresolved.isEmpty():
        merged = unresolved.withColumn(
            "ways", _apply_batch_udf(lambda: merge_transitions, "string", "pieces")
        )
        resolved = resolved.unionByName(
            unresolved.join(_resolve_boundary_states(merged, fan_in), ["chat", "block"])
        )
    return_type = "array<struct<entry: string, exit: string>>"
    child_states = _apply_batch_udf(
        lambda: resolve_children, return_type, "pieces", "entry", "exit"
    )
    return (
        resolved.select("chat", "block", child_states.alias("ends"))
        .selectExpr("chat", "block", "posexplode(ends) AS (at, own)")
        .selectExpr("chat", f"block * {fan_in} + at AS block", "own.*")
    )


def _compute_block_edits(blocks: DataFrame) -> DataFrame:
    """Compute the :func:`annotate_repairs` rows for resolved blocks, in order within each block."""
    return_type = "array<struct<edit: string, turn: int, initial: string>>"
    steps = _apply_batch_udf(
        lambda: Aligner().steps, return_type, "shape", "entry", "exit"
    )
    cost_map_entries = ", ".join(
        f"'{edit}', {cost}" for edit, cost in EDIT_COSTS.items()
    )
    stays_truncated = f"turn.fault = 'truncated' AND own.edit != '{DELETE}'"
    new_role_expr = "if(own.initial = 'u', 'user', 'assistant')"
    edits = (
        blocks.select("block", "turns", steps.alias("steps"))
        .selectExpr("block", "turns", "posexplode(steps) AS (step, own)")
        .selectExpr("*", "get(turns, own.turn) AS turn")
        .selectExpr(
            "turn.row",
            "turns[0].row.conv_id AS conv_id",
            f"if(own.edit IN ('{KEEP}', '{DELETE}'), string(turn.row.role), {new_role_expr}) AS role",
            f"if(own.edit = '{INSERT}', '', string(turn.row.text)) AS text",
            "block",
            "step",
            "own.edit",
            "string(turn.row.role) AS old_role",
            "turn.fault",
            f"map({cost_map_entries})[own.edit] + if({stays_truncated}, {TRUNCATION_COST}, 0) AS cost",
        )
    )
    return unpack_rows(edits, *edits.columns[1:])


def _compute_edits_by_chat_length(
    df: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the edits of single-block and multi-block conversations as two DataFrames.

    In the first, each conversation's edits are contiguous and in order.
    """
    if block_size < 2:
        raise ValueError(f"block_turns must be at least 2, not {block_size}")
    turns = _prepare_turns(df)
    chat_sizes = aggregate(turns, ["chat"], "count(*) AS key_rows")
    long_chats = materialize(chat_sizes.where(f"key_rows > {block_size}"))
    short_df, long_df = (
        lookup_join(turns, long_chats, ["chat"], how, key_sizes=long_chats)
        for how in ("left_anti", "left_semi")
    )
    short_edits = _compute_block_edits(
        _with_default_boundary_states(
            _collect_blocks(short_df.selectExpr("*", "0L AS block", "0L AS last"))
        )
    )
    if long_chats.isEmpty():
        return short_edits, short_edits.limit(0)
    blocks = materialize(_collect_blocks(_split_into_blocks(long_df, block_size)))
    shapes = blocks.select("chat", "block", "last", "shape")
    transitions = shapes.withColumn(
        "ways", _apply_batch_udf(_make_transitions_serializer, "string", "shape")
    )
    return short_edits, _compute_block_edits(
        blocks.join(
            _resolve_boundary_states(transitions, block_size), ["chat", "block"]
        )
    )


def _make_transitions_serializer() -> Callable[[str], str]:
    aligner = Aligner()
    return lambda shape: json.dumps(aligner.ways(shape))


def annotate_repairs(df: DataFrame, block_turns: int = TURNS_PER_BLOCK) -> DataFrame:
    """Annotate turns (``conv_id``, ``turn``, ``role``, ``text``) with the edits that repair them.

    ``fault`` is the first match among ``blank`` (only ASCII whitespace), ``duplicate`` (the same
    role and text occur earlier in the conversation) and ``truncated`` (does not end in one of
    ``.!?``). ``edit`` is K (keep), R (reassign role), D (delete, required for blank and duplicate
    rows) or I (insert a row with empty text and nulls in the other columns). The edits are the
    minimum-cost sequence that makes the role initials match ``(s?(ua)+)?``, with ties broken
    lexicographically. Each row also has its ``cost`` and ``old_role``. To get the repaired
    conversation, drop the D rows and order by ``block`` and ``step``. ``block_turns`` limits how
    many turns are collected into a block and does not affect the edits.

    Rows are ordered by turn, nulls first, with ties broken by role, text prefix and text hash. A
    null text is blank, a null role is never valid, and null IDs form one conversation. Among
    identical rows, all but one are duplicates. Texts and conversations of any length are processed
    in full. Empty input gives empty output. Other columns pass through, unless they share a name
    with an output column, in which case they are overwritten.
    """
    short_edits, long_edits = _compute_edits_by_chat_length(df, block_turns)
    return short_edits.union(long_edits)


def apply_repairs(df: DataFrame, block_turns: int = TURNS_PER_BLOCK) -> DataFrame:
    """Apply the edits from :func:`annotate_repairs` and return conversations ready for training.

    Deleted rows are dropped, and ``turn`` is renumbered consecutively from 0, replacing ``block``
    and ``step``. ``old_turn`` is null for inserted rows. A conversation whose rows are all deleted
    is omitted. Long conversations are numbered using range partitioning. Other edge cases are
    handled as in :func:`annotate_repairs`.
    """
    short_df, long_df = (
        _prepare_turns(edits.where(f"edit != '{DELETE}'")).select(
            "row", "chat", "row.block", "row.step"
        )
        for edits in _compute_edits_by_chat_length(df, block_turns)
    )
    short_df = short_df.selectExpr(
        "row", "row_number() OVER (PARTITION BY chat ORDER BY step) - 1L"
    )
    long_df = materialize(long_df.selectExpr("*", "0 AS whole"))
    positioned = with_position(long_df, ["whole"], ["chat", "block", "step"])
    chat_stats = materialize(
        aggregate(positioned, ["chat"], "min(position) AS first", "count(*) key_rows")
    )
    long_df = lookup_join(
        positioned, chat_stats, ["chat"], key_sizes=chat_stats
    ).selectExpr("row", "position - first")
    renumbered = (
        short_df.union(long_df)
        .toDF("row", "turn")
        .withColumn("old_turn", col("row.turn"))
    )
    return unpack_rows(renumbered, "turn", "old_turn").drop("block", "step")


def _summarize_edits(edits: Iterable[tuple]) -> dict[str, object]:
    """Summarize one conversation's edits in a streaming pass, buffering only the audit string."""
    counters = Counter(dict.fromkeys(COUNTERS, 0))
    audit = bytearray()
    digest = hashlib.sha256()
    prev_turn = prev_initial = None
    separator = ""
    for _, turn, role, text, edit, old_role, fault, cost in edits:
        audit += edit.encode()
        counters["cost"] += cost
        if fault:
            counters[fault] += 1
        if edit != DELETE:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
        if edit != INSERT:
            initial = (old_role or "")[:1]
            if prev_initial is not None:
                counters["illegal"] += (
                    prev_initial,
                    initial,
                ) not in _VALID_ROLE_TRANSITIONS
            if prev_turn is not None:
                counters["gaps"] = min(
                    counters["gaps"] + max(turn - prev_turn - 1, 0), 2**63 - 1
                )
            prev_turn, prev_initial = turn, initial
    return {**counters, "audit": audit.decode(), "repaired_sha256": digest.hexdigest()}


def build_repair_report(df: DataFrame, block_turns: int = TURNS_PER_BLOCK) -> DataFrame:
    """Summarize the faults and edits from :func:`annotate_repairs` per conversation.

    The report has counts of missing turn numbers (``gaps``), rows with each fault and invalid role
    transitions (``illegal``), plus the total ``cost``, the concatenated edit codes (``audit``) and
    a hash of the repaired ``role:text`` lines. The hash must be computed sequentially, so each
    conversation streams through a single task, which buffers one byte per edit.
    """
    limit_arrow_batch_size(df.sparkSession)
    counters_ddl = ", ".join(f"{name} bigint" for name in COUNTERS)
    summary_schema = StructType.fromDDL(
        f"{counters_ddl}, audit string, repaired_sha256 string"
    )
    schema = StructType([df.select("conv_id").schema[0], *summary_schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edits = (edit for batch in batches for edit in zip(*batch.to_pydict().values()))
        summaries = (
            {"conv_id": conv_id, **_summarize_edits(group)}
            for conv_id, group in groupby(edits, itemgetter(0))
        )
        while chunk := list(islice(summaries, _REPORT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    short_edits, long_edits = _compute_edits_by_chat_length(df, block_turns)
    long_edits = long_edits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "step"
    )
    role, text, old_role = map(make_valid_utf8, ("role", "text", "old_role"))
    columns = ("conv_id", "turn", role, text, "edit", old_role, "fault", "cost")
    return (
        short_edits.union(long_edits)
        .select(*columns)
        .mapInArrow(summarize_partition, schema)
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's faults and the minimum-cost edits that make its roles alternate."""
    return build_repair_report(read_input(spark, data_dir, "conversations"))
