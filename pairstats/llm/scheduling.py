"""Proportionate-fair (Pfair) scheduling for :mod:`pairstats.llm.mixing`, in parallel slices.

Scheduling a slice of slots requires only the blocks that are pending at its start. The *backlog*,
the number of blocks pending before a slot, depends only on release times because every slot
consumes one block. Only a stream's latest block can be pending, and of the blocks released up to a
given slot, the number still pending cannot exceed the minimum backlog since then. Within those
bounds, the blocks with the latest deadlines remain. The schedule is therefore independent of the
slice boundaries.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pairstats.operators.skew import repartition_for_compute
from pairstats.session import rows_per_slice


def _count_released_blocks(share: int, period: int, slot: int) -> int:
    """Count the blocks that a stream releases before ``slot``."""
    return -(-slot * share // period)


def _deadline(share: int, period: int, turn: int) -> int:
    return -(-(turn + 1) * period // share)


def _min_backlogs(
    shares: Sequence[int], period: int, start: int, end: int
) -> np.ndarray:
    """Return, per stream, the minimum end-of-slot backlog in the slice since its latest release."""
    arrivals = [0] * (end - start)
    latest_releases = []
    backlog = -start
    for share in shares:
        n_released = _count_released_blocks(share, period, start)
        release_offset = 0
        backlog += n_released
        for turn in range(n_released, _count_released_blocks(share, period, end)):
            release_offset = turn * period // share - start
            arrivals[release_offset] += 1
        latest_releases.append(release_offset)
    backlogs = backlog + np.cumsum(np.array(arrivals) - 1)
    return np.minimum.accumulate(backlogs[::-1])[::-1][latest_releases]


def _assign_slots(
    shares: Sequence[int],
    min_backlogs: Sequence[int],
    period: int,
    start: int,
    end: int,
) -> Iterator[tuple[int, int]]:
    """Yield ``(stream, turn)`` for each slot in a slice, given the preceding minimum backlogs."""

    def make_release_event(stream: int, turn: int) -> tuple[int, int, int]:
        return turn * period // shares[stream], stream, turn

    def enqueue(stream: int, turn: int) -> None:
        heapq.heappush(
            ready_queue, (_deadline(shares[stream], period, turn), stream, turn)
        )

    ready_queue = []
    next_turns = [_count_released_blocks(share, period, start) for share in shares]
    for _, stream, turn in sorted(
        make_release_event(i, turn - 1) for i, turn in enumerate(next_turns)
    ):
        enqueue(stream, turn)
        if len(ready_queue) > min_backlogs[stream]:
            heapq.heappop(ready_queue)
    release_queue = sorted(
        make_release_event(stream, turn) for stream, turn in enumerate(next_turns)
    )
    for slot in range(start, end):
        while release_queue[0][0] == slot:
            _, stream, turn = release_queue[0]
            heapq.heapreplace(release_queue, make_release_event(stream, turn + 1))
            enqueue(stream, turn)
        yield heapq.heappop(ready_queue)[1:]


def schedule_streams(streams: DataFrame, n_slots: int) -> DataFrame:
    """Assign a ``stream`` and its block index (``turn``) to each ``first_slot`` below ``n_slots``.

    ``streams`` is a materialized table of ``stream`` and a positive integer ``share``. Ties are
    broken by ascending ``stream``. Each task holds one slice and one entry per stream.
    """
    spark = streams.sparkSession
    n_streams, period = streams.selectExpr("count(*)", "sum(share)").first()
    # Every slice scans all streams, so slices with fewer slots than streams would be inefficient.
    slice_size = max(rows_per_slice(spark), n_streams)

    def compute_initial_state(rows: pa.Table) -> pa.Table:
        start = rows["start"][0].as_py()
        shares = rows["share"].to_numpy().tolist()
        min_backlogs = np.zeros(len(rows), np.int64)
        if start:
            min_backlogs = _min_backlogs(shares, period, start - slice_size, start)
        released_counts = pa.array(
            [_count_released_blocks(share, period, start) for share in shares]
        )
        return rows.append_column("released", released_counts).append_column(
            "backlog", pa.array(min_backlogs)
        )

    def schedule_slice(rows: pa.Table) -> pa.Table:
        rows, start = rows.sort_by("stream"), rows["start"][0].as_py()
        end = min(start + slice_size, n_slots)
        shares, min_backlogs = (
            rows[name].to_numpy().tolist() for name in ("share", "backlog")
        )
        stream_indices, turns = np.fromiter(
            _assign_slots(shares, min_backlogs, period, start, end), (np.int64, 2)
        ).T
        columns = [rows["stream"].take(stream_indices), turns, np.arange(start, end)]
        return pa.table(columns, ["stream", "turn", "first_slot"])

    slice_starts = spark.range(0, n_slots, slice_size).toDF("start")
    stream_slices = streams.select("stream", "share").crossJoin(broadcast(slice_starts))
    state_schema = (
        "stream string, share bigint, start bigint, released bigint, backlog bigint"
    )
    states = (
        repartition_for_compute(stream_slices, "start")
        .groupBy("start")
        .applyInArrow(compute_initial_state, state_schema)
    )
    min_backlog_expr = (
        "min(backlog) OVER (PARTITION BY stream, released ORDER BY start)"
    )
    states = repartition_for_compute(
        states.withColumn("backlog", expr(min_backlog_expr)), "start"
    )
    schedule_schema = "stream string, turn bigint, first_slot bigint"
    return states.groupBy("start").applyInArrow(schedule_slice, schedule_schema)
