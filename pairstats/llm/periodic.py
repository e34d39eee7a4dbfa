"""Finding and collapsing periodic runs of words, such as generation loops, tickers and keyword spam.

Every run has a *Lyndon root*: one period that is the longest Lyndon word starting at its position,
under either the symbol order or its reverse (Bannai et al. 2017). A text of ``n`` words therefore
has ``2 * n`` candidates. Each is extended to the right using the suffix tree of the text, and to
the left using that of the reversed text, in constant time for any period length.
"""

import re
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from pairstats.llm.arrays import factorize, lengths_to_offsets, split_words
from pairstats.llm.documents import map_texts, pack_row, read_input, unpack_rows
from pairstats.llm.suffix_trees import LongestCommonExtensions

MIN_LENGTH = 24
MIN_PERIODS = 3

_RUN_FIELDS = ["start", "length", "period"]
_RUN_SCHEMA = "struct<start: bigint, length: bigint, period: bigint>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_END = re.compile(rb"(?<=\S)(?=\s)")


def _lyndon_words(ranks: list[int]) -> list[tuple[int, int]]:
    """Return each position's longest Lyndon word as a span ending at the next smaller suffix."""
    spans, stack = [], []
    for position, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            spans.append((stack.pop(), position))
        stack.append(position)
    return spans


def find_periodic_runs(
    symbols: list[int], min_length: int, min_periods: int
) -> np.ndarray:
    """Return (start, length, minimal period) for each qualifying run, sorted by start and period."""
    forward_lce = LongestCommonExtensions(symbols)
    orders = (forward_lce.ranks.tolist(), (-forward_lce.ranks).tolist())
    roots = (
        np.array(_lyndon_words(ranks), np.int64).reshape(-1, 2) for ranks in orders
    )
    starts, ends = np.vstack(list(roots)).T
    right = forward_lce.lengths(starts, ends)
    left = LongestCommonExtensions(symbols[::-1]).lengths(
        len(symbols) - starts, len(symbols) - ends
    )
    periods = ends - starts
    lengths = left + periods + right
    is_long_enough = lengths >= np.maximum(min_length, min_periods * periods)
    runs = np.column_stack([starts - left, periods, lengths])[is_long_enough]
    return np.unique(runs, axis=0)[:, [0, 2, 1]]


def _find_repetitive_texts(
    symbols: np.ndarray, text_indices: np.ndarray, width: int
) -> np.ndarray:
    """Return indices of texts with a repeated ``width``-word n-gram, allowing false positives."""
    hashes = text_indices[: max(len(text_indices) - width + 1, 0)].astype(np.uint64)
    for offset in range(width):
        hashes = hashes * _HASH_MULTIPLIER + symbols[
            offset : offset + len(hashes)
        ].view(np.uint64)
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    return np.union1d(
        text_indices[order[duplicates]], text_indices[order[duplicates + 1]]
    )


def _collapse_runs_batch(
    texts: pa.Array, min_length: int, min_periods: int
) -> pa.StructArray:
    words, text_indices = split_words(texts)
    symbols = factorize(words)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    offsets = lengths_to_offsets(word_counts)
    runs = [np.empty((0, 3), np.int64)] * len(texts)
    keep_mask = np.ones(len(words), bool)
    # A run minus one period occurs twice, so skip indexing texts without a repeat that long.
    for i in _find_repetitive_texts(
        symbols, text_indices, min_length - min_length // min_periods
    ):
        word_slice = slice(offsets[i], offsets[i + 1])
        runs[i] = find_periodic_runs(
            symbols[word_slice].tolist(), min_length, min_periods
        )
        for start, length, period in runs[i]:
            keep_mask[word_slice][start + period : start + length] = False

    all_runs = pa.StructArray.from_arrays(list(np.vstack(runs).T), _RUN_FIELDS)
    kept_offsets = lengths_to_offsets(
        np.bincount(text_indices[keep_mask], minlength=len(texts))
    )
    kept_words = pa.ListArray.from_arrays(kept_offsets, words.filter(keep_mask))
    columns = {
        "n_words": word_counts,
        "runs": pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, runs))), all_runs
        ),
        "collapsed": pc.binary_join(kept_words, pa.scalar(" ", words.type)),
    }
    return pa.record_batch(columns).to_struct_array()


def _remove_runs_batch(
    texts: pa.Array, min_length: int, min_periods: int
) -> pa.StructArray:
    """Return each cleaned text (null if it had no runs) and the number of words dropped."""
    runs = _collapse_runs_batch(texts, min_length, min_periods).field("runs")
    cleaned = [None] * len(texts)
    n_dropped = np.zeros(len(texts), np.int64)
    for i in np.flatnonzero(runs.value_lengths().to_numpy()):
        tokens = _WORD_END.split(texts[i].as_py().encode())
        keep_mask = np.ones(len(tokens), bool)
        for run in runs[i].as_py():
            keep_mask[run["start"] :][run["period"] : run["length"]] = False
        cleaned[i], n_dropped[i] = b"".join(
            compress(tokens, keep_mask)
        ), np.count_nonzero(~keep_mask)
    return pa.StructArray.from_arrays(
        [pa.array(cleaned, texts.type), n_dropped], ["cut", "n_dropped"]
    )


def _validate_run_params(min_length: int, min_periods: int) -> None:
    if min_periods < 2 or min_length < min_periods:
        raise ValueError("a run needs at least two periods, and a word for each")


def collapse_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Add each text's ``n_words``, its periodic ``runs``, and the ``collapsed`` text.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run spans at least
    ``min_length`` words and ``min_periods`` times its minimal period, and cannot be extended in
    either direction. Runs may nest or overlap, and are sorted by ``start``, then ``period``. The
    collapsed text drops everything after the first period of each run and joins the remaining
    words with single spaces.

    Null and empty texts have no runs and collapse to an empty string. Rows are processed
    independently without a shuffle, so duplicates and null ids need no special handling. Texts are
    never truncated and are processed in near-linear time. Empty input gives empty output, and
    existing columns with the output names are overwritten.
    """
    _validate_run_params(min_length, min_periods)
    return map_texts(
        docs,
        lambda batches: (
            _collapse_runs_batch(texts, min_length, min_periods) for texts in batches
        ),
        f"n_words bigint, runs array<{_RUN_SCHEMA}>, collapsed string",
    )


def remove_periodic_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Remove the words that :func:`collapse_runs` drops from ``text``, preserving its layout.

    Each word is removed with its leading whitespace, so other line breaks and indentation are
    preserved. ``n_dropped`` counts the removed words, and ``n_chars`` is updated if present. Texts
    without runs, including nulls, are unchanged. Other edge cases match :func:`collapse_runs`.
    """
    _validate_run_params(min_length, min_periods)
    rows = map_texts(
        docs.select(pack_row(docs), "text"),
        lambda batches: (
            _remove_runs_batch(texts, min_length, min_periods) for texts in batches
        ),
        "cut string, n_dropped bigint",
    )
    updated_columns = {"text": coalesce("cut", "row.text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = coalesce(F.length("cut"), "row.n_chars")
    return unpack_rows(rows.withColumns(updated_columns), *updated_columns, "n_dropped")


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Summarize each row of :func:`collapse_runs` output by its run with the most periods.

    Also returns SHA-256 digests of the runs and the collapsed text. Ties go to the first run, and
    the run fields are null for texts without runs.
    """
    has_more_periods = "run.length * best.period > best.length * run.period"
    best_run = f"aggregate(runs, get(runs, 0), (best, run) -> if({has_more_periods}, run, best))"
    run_lines = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return collapsed.withColumn("best", expr(best_run)).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length DIV best.period AS exponent_milli",
        f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
        "n_words",
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the runs of consecutively repeated word sequences in each document."""
    return summarize_runs(
        collapse_runs(read_input(spark, data_dir).select("doc_id", "text"))
    )
