"""Mixing sources to target weights by proportionate-fair scheduling (Baruah et al. 1996).

Each source is shuffled and split into blocks, and the output is a sequence of one-block slots.
Block ``j`` of a source with share ``w`` is released at slot ``floor(j / w)`` and is due before slot
``ceil((j + 1) / w)``. Each slot takes the released block with the earliest deadline, so after any
``t`` slots, every source is less than one block away from ``w * t``.

With integer weights, the schedule repeats with a period equal to their sum. Only one period is
computed, by :mod:`pairstats.llm.scheduling`, and each block's slot is derived from it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    ifnull,
    lit,
    sequence,
    when,
)

from pairstats.llm.documents import pack_row, read_input, unpack_rows
from pairstats.llm.numbering import document_shuffle_key, with_shuffled_index
from pairstats.llm.scheduling import schedule_streams
from pairstats.operators.columns import aggregate
from pairstats.operators.skew import fits_broadcast, lookup_join
from pairstats.sources.filesystem import FileSystem
from pairstats.sources.scratch import materialize
from pairstats.sources.tables import create_literal_df, get_table_path

BLOCK_SIZE = 5
MAX_SHARE = 0.25

# Optional table of target weights in the data directory, with columns ``source`` and ``weight``.
WEIGHTS_TABLE = "source_weights"

Weights = Mapping[str | None, int] | DataFrame


def compute_capped_weights(
    docs: DataFrame, max_share: float = MAX_SHARE, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return a ``weight`` per ``source`` that downsamples dominant sources and keeps the rest.

    A source is dominant if it has more than ``max_share`` of the documents, and is capped at that
    share of the mixture. However, it never shrinks below the largest non-dominant source, and no
    more documents are dropped than the non-dominant sources contain in total. A few tiny sources
    can therefore cause only a few rows to be dropped.

    Weights are block counts, so nothing is oversampled. The null source is treated like any other.
    """
    if not 0 < max_share <= 1:
        raise ValueError(f"max_share must be above 0 and at most 1, not {max_share}")
    sizes = materialize(
        docs.groupBy(col("source").cast("string").alias("source")).count()
    )
    total = sizes.selectExpr("ifnull(sum(count), 0)").first()[0]
    is_dominant = f"count > {max_share * total}D"
    other_count = f"if({is_dominant}, 0, count)"
    num_dominant, other_total, other_max = sizes.selectExpr(
        f"count_if({is_dominant})",
        f"ifnull(sum({other_count}), 0)",
        f"ifnull(max({other_count}), 0)",
    ).first()
    cap = max(max_share * other_total / (1 - max_share * num_dominant), other_max)
    drop_fraction = other_total / max(
        total - other_total - num_dominant * cap, other_total, 1
    )
    target_count = f"rint(count - {drop_fraction}D * greatest(count - {cap}D, 0))"
    return sizes.selectExpr("source", f"ceil({target_count} / {block_size}) AS weight")


def resolve_target_weights(docs: DataFrame, data_dir: str) -> DataFrame:
    """Read the weights table in ``data_dir``, falling back to :func:`compute_capped_weights`."""
    spark = docs.sparkSession
    path = get_table_path(data_dir, WEIGHTS_TABLE)
    table_exists = FileSystem(spark, path).exists(path)
    return spark.read.parquet(path) if table_exists else compute_capped_weights(docs)


def _stream_key() -> Column:
    """Encode the source as a non-null join key. Null becomes the empty string and sorts first."""
    source_hex = F.hex(col("source").cast("string"))
    return ifnull(concat(lit("+"), source_hex), lit("")).alias("stream")


def _prepare_weights(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate the weights and return them as a materialized table of ``stream`` and ``share``."""
    if isinstance(weights, Mapping):
        if not all(isinstance(weight, int) for weight in weights.values()):
            raise ValueError("weights must be whole numbers from 0")
        weights = create_literal_df(
            spark, weights.items(), "source string, weight bigint"
        )
    shares = materialize(weights.select(_stream_key(), "weight"))
    invalid_count = "count_if(weight IS NULL OR weight < 0 OR weight != floor(weight))"
    if any(
        shares.selectExpr(invalid_count, "count(*) - count(DISTINCT stream)").first()
    ):
        raise ValueError("weights must be whole numbers from 0, one for each source")
    return shares.selectExpr("stream", "bigint(weight) AS share")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_SIZE,
    epochs: int = 1,
    lot: Column | None = None,
) -> DataFrame:
    """Interleave the documents of each ``source`` in blocks, in proportion to integer ``weights``.

    Returns one row per document and ``epoch``, with its source's ``target_share``, its ``block``,
    the block's ``release``, ``deadline`` and ``slot``, and its ``position`` in the mixture. The
    mixture ends before the first slot whose source has exhausted its epochs, since the weights
    cannot be maintained after that. Rows past the end or with weight 0 have a null slot and
    position. Only a source's final block can be partial, which leaves a gap in the positions.

    Each source is ordered by ``lot``, a 64-bit shuffle key that defaults to a hash of id and text.
    ``weights`` is a mapping or a table of ``source`` and ``weight``, of any size and any sum.
    The null source and all unlisted sources share the weight of ``None``, which defaults to 0.
    Duplicate rows are separate documents and end up adjacent because their shuffle keys match.
    Null ids and null, empty or long texts get no special handling. Empty input gives empty output,
    and existing columns with the output names are overwritten.
    """
    if block_size < 1 or epochs < 1:
        raise ValueError("block_size and epochs must be at least 1")
    shares = _prepare_weights(docs.sparkSession, weights)
    can_broadcast = fits_broadcast(shares)
    source_sizes = materialize(
        aggregate(docs.select(_stream_key()), ["stream"], "count(*) AS key_rows")
    )

    def assign_streams(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df, shares, ["stream"], "left", can_broadcast, key_sizes=source_sizes
        )
        return joined.withColumn("stream", expr("if(share IS NULL, '', stream)")).drop(
            "share"
        )

    stream_sizes = aggregate(
        assign_streams(source_sizes), ["stream"], "sum(key_rows) AS key_rows"
    )
    streams = materialize(
        shares.join(stream_sizes, "stream", "full")
        .selectExpr(
            "stream", "nullif(share, 0) AS share", "ifnull(key_rows, 0) AS size"
        )
        .selectExpr(
            "*", f"(size * {epochs} + {block_size - 1}) DIV {block_size} AS blocks"
        )
    )
    active = streams.filter("share > 0")
    period, num_blocks = active.selectExpr(
        "ifnull(sum(share), 0)", "ifnull(sum(blocks), 0)"
    ).first()
    # At least one source is exhausted once there are more slots than blocks.
    schedule = materialize(schedule_streams(active, min(period, num_blocks + 1)))
    slot = expr(f"block DIV share * {period} + first_slot")
    end_blocks = active.selectExpr(
        "stream", "share", "blocks AS block", "blocks % share AS turn"
    )
    end_slot = (
        end_blocks.join(schedule.hint("merge"), ["stream", "turn"])
        .select(F.min(slot))
        .first()[0]
    )

    lot = document_shuffle_key() if lot is None else lot.alias("lot")
    rows = with_shuffled_index(
        assign_streams(docs.select(pack_row(docs), _stream_key(), lot)), "stream"
    )
    rows = (
        lookup_join(
            rows, streams, ["stream"], "left", can_broadcast, key_sizes=stream_sizes
        )
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn("number", expr("epoch * size + number"))
        .withColumn("block", expr(f"number DIV {block_size}"))
        .withColumn("turn", expr("block % share"))
    )
    turn_sizes = schedule.join(streams, "stream").selectExpr(
        "stream", "turn", f"size * {epochs} DIV share AS key_rows"
    )
    decimal_block = "CAST(block AS DECIMAL(19))"
    output_columns = {
        "target_share": expr(f"ifnull(share / {max(period, 1)}, 0)"),
        "release": expr(f"{decimal_block} * {period} DIV share"),
        "deadline": expr(f"(({decimal_block} + 1) * {period} + share - 1) DIV share"),
        "slot": when(slot < (end_slot or 0), slot),
    }
    mixed = (
        lookup_join(rows, schedule, ["stream", "turn"], "left", key_sizes=turn_sizes)
        .withColumns(output_columns)
        .withColumn("position", expr(f"slot * {block_size} + number % {block_size}"))
    )
    return unpack_rows(mixed, "epoch", "block", *output_columns, "position")


def sample_mixture(
    docs: DataFrame, weights: Weights, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the documents :func:`mix_sources` schedules in one epoch, with their ``position``.

    Scheduling uses only sources and shuffle keys. The full rows are joined to their positions in
    one shuffle, or two if there are duplicates on source, id and text. Edge cases are handled as
    in :func:`mix_sources`.
    """
    shuffle_keys = materialize(
        docs.select("source", _stream_key(), document_shuffle_key())
    )
    positions = mix_sources(shuffle_keys, weights, block_size, lot=col("lot")).filter(
        "position IS NOT NULL"
    )
    rows = docs.select(pack_row(docs), _stream_key(), document_shuffle_key())
    join_keys = ["lot", "stream"]
    if not shuffle_keys.groupBy(join_keys).count().filter("count > 1").isEmpty():
        row_number_sql = (
            "row_number() OVER (PARTITION BY lot, stream ORDER BY {}) AS copy".format
        )
        rows = rows.selectExpr("*", row_number_sql("lot"))
        positions = positions.selectExpr("*", row_number_sql("position"))
        join_keys.append("copy")
    positions = materialize(positions.select(*join_keys, "position"))
    return unpack_rows(rows.join(positions.hint("shuffle_hash"), join_keys), "position")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a training order that matches the target weights."""
    docs = read_input(spark, data_dir).select(
        "doc_id", "source", document_shuffle_key()
    )
    return mix_sources(
        docs, resolve_target_weights(docs, data_dir), lot=col("lot")
    ).drop("lot", "epoch")
