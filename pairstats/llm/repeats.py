"""Exact substring deduplication using run-length indexes over shards of the corpus.

A *window* is a substring of the minimum repeat length. Identical windows have the same anchor (see
:mod:`pairstats.llm.minimizers`), so the corpus can be sharded by anchor without missing a match:

1. Count the anchors. A window whose anchor occurs only once cannot be a repeat.
2. Deduplicate the text segments (``stretches``) around the other anchors and route them to shards.
3. Index each shard and use its matching statistics to find the windows that occur more than once.

An anchor with too many segments for one shard is a hot key, flagged as ``crowded``. Its segments
are processed recursively with longer anchors to spread them across shards. Hashes are used only
for partitioning; repeats are confirmed by comparing bytes.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from pairstats.llm.arrays import (
    lengths_to_offsets,
    portions,
    run_offsets,
    split_words,
    to_list,
    rebatch_by_group,
)
from pairstats.llm.documents import (
    limit_arrow_batch_size,
    map_texts,
    read_input,
    text_key,
    sanitized_text,
    with_struct_fields,
)
from pairstats.llm.findings import split_by_findings, join_findings
from pairstats.llm.minimizers import Minimizers
from pairstats.llm.run_length_index import RunLengthIndex
from pairstats.operators.columns import aggregate
from pairstats.operators.skew import salted_join
from pairstats.sources.scratch import materialize_and_clean_up, materialize

MIN_LENGTH = 400
MIN_WORDS = 51
MAX_STRETCHES_PER_ANCHOR = 1024

# Anchors with at most this many occurrences are sharded by one of the pages that contain them.
# This co-locates most anchors of a repeated passage, so they merge into a single segment.
_MAX_PAGED = 128
_PAGE = 4096

# Code points used to encode words. Each takes exactly three bytes in UTF-8.
_WORD_CODE_POINTS = range(0x800, 0xD800)
_BYTES_PER_CODE_POINT = 3

_INDEX_BYTES = 1 << 16
_RANGES_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_MATCHES_SCHEMA = f"key binary, copies bigint, windows {_RANGES_SCHEMA}"


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    minimizers = Minimizers(window, anchor_length)
    for batch in filter(len, batches):
        row_indices, *run_columns, is_repeated = minimizers.runs(to_list(batch["data"]))
        is_repeated |= batch["copies"].to_numpy()[row_indices] > 1
        names = ["key", "start", "end", "anchor", "recurs"]
        yield pa.record_batch(
            [batch["key"].take(row_indices), *run_columns, is_repeated], names
        )


def _route_to_shards(
    strings: DataFrame, window: int, anchor_length: int, crowd: int
) -> DataFrame:
    """Return each distinct string's candidate repeat segments (``stretches``) and their shards."""
    find_runs = partial(_find_anchor_runs, window=window, anchor_length=anchor_length)
    schema = "key binary, start bigint, end bigint, anchor bigint, recurs boolean"
    runs = materialize(strings.mapInArrow(find_runs, schema))
    page_hash_expr = f"min(xxhash64(key, start DIV {_PAGE}))"
    anchors = aggregate(
        runs,
        ["anchor"],
        "count(*) AS key_rows",
        "any(recurs) AS recurs",
        f"if(count(*) <= {min(_MAX_PAGED, crowd)}, {page_hash_expr}, anchor) AS shard",
    )
    repeated_anchors = materialize(
        anchors.filter("key_rows > 1 OR recurs").drop("recurs")
    )
    # Once an anchor spans the whole window, its segments are identical and need no further split.
    hot_key_expr = f"key_rows > {crowd} AND {anchor_length < window} AS crowded"
    routed = aggregate(
        salted_join(
            runs.drop("recurs"),
            repeated_anchors,
            ["anchor"],
            key_sizes=repeated_anchors,
        ),
        ["key"],
        "count(*) AS rows",
        f"sort_array(collect_set(struct(start, end, shard, {hot_key_expr}))) AS runs",
    )
    # Merge adjacent runs in a shard into one segment, from the first run's start to the last's end.
    boundary_template = "({0}.end = {1}.start AND {0}.shard = {1}.shard AND NOT run.crowded) IS NOT TRUE"
    first_runs = f"filter(runs, (run, i) -> {boundary_template.format('get(runs, i - 1)', 'run')})"
    last_runs = f"filter(runs, (run, i) -> {boundary_template.format('run', 'get(runs, i + 1)')})"
    segment_expr = "struct(head.start, tail.end, head.shard, head.crowded)"
    return routed.selectExpr(
        "key",
        "rows DIV size(runs) AS copies",
        f"zip_with({first_runs}, {last_runs}, (head, tail) -> {segment_expr}) AS stretches",
    )


def _build_range_lists(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    ranges = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(offsets, ranges)


def _index_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Index the shards and yield their repeated windows, batching small shards into one index.

    A segment with duplicates is indexed twice so that it matches itself.
    """
    for batch in rebatch_by_group(batches, "shard"):
        strings, copies = to_list(batch["data"]), batch["copies"].to_numpy()
        shard_offsets = run_offsets(batch["shard"].to_numpy())
        matches = []
        for start_shard, end_shard in portions(
            lengths_to_offsets(list(map(len, strings)))[shard_offsets], _INDEX_BYTES
        ):
            rows = range(shard_offsets[start_shard], shard_offsets[end_shard])
            entries = [*rows, *(row for row in rows if copies[row] > 1)]
            index = RunLengthIndex([strings[row] for row in entries])
            entry_indices, starts, ends = index.long_matches(window)
            matches.append(
                np.stack([entry_indices + rows.start, starts, ends])[
                    :, entry_indices < len(rows)
                ]
            )
        row_indices, starts, ends = np.hstack(matches)
        offsets = run_offsets(row_indices)
        matched_rows = batch.select(["key", "copies"]).take(row_indices[offsets[:-1]])
        yield matched_rows.append_column(
            "windows", _build_range_lists(offsets, starts, ends)
        )


def _find_repeated_windows(
    strings: DataFrame, window: int, anchor_lengths: list[int], crowd: int
) -> DataFrame:
    """Return ``key``, ``copies`` and ranges of repeated ``windows`` for each string with repeats.

    Each row of ``strings`` represents ``copies`` occurrences of ``data``, whose digest is ``key``.
    """
    spark = strings.sparkSession
    routes = materialize_and_clean_up(
        spark, lambda: _route_to_shards(strings, window, anchor_lengths[0], crowd)
    )
    _, routed = split_by_findings(
        strings.withColumnRenamed("copies", "own_copies"), routes
    )
    exploded = routed.select("*", inline("stretches")).selectExpr(
        "key AS whole",
        "copies AS whole_rows",
        "own_copies AS copies",
        "start AS offset",
        "shard",
        "crowded",
        f"substring(data, int(start) + 1, int(end - start) + {window - 1}) AS data",
    )
    segments = materialize(exploded.withColumn("key", text_key(col("data"))))
    distinct_segments = aggregate(
        segments, ["key", "shard", "crowded", "data"], "sum(copies) AS copies"
    )

    matches = (
        distinct_segments.filter("NOT crowded")
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(partial(_index_shards, window=window), _MATCHES_SCHEMA)
    )
    if not segments.filter("crowded").isEmpty():
        hot_segments = materialize(
            distinct_segments.filter("crowded").select("key", "data", "copies")
        )
        matches = matches.unionByName(
            _find_repeated_windows(hot_segments, window, anchor_lengths[1:], crowd)
        )
    matches = materialize(matches.withColumnRenamed("copies", "key_rows"))

    occurrences = segments.select("key", "whole", "whole_rows", "copies", "offset")
    matched_windows = salted_join(
        occurrences, matches, ["key"], key_sizes=matches
    ).select("*", inline("windows"))
    return aggregate(
        matched_windows,
        ["whole"],
        "max(whole_rows * copies) AS copies",
        "collect_set(struct(offset + start AS start, offset + end AS end)) AS windows",
    ).withColumnRenamed("whole", "key")


def _remove_repeated_spans(
    texts: pa.Array, windows: pa.Array, window: int
) -> pa.StructArray:
    """Merge each text's sorted window ranges, and return the merged spans and remaining bytes."""
    ranges = np.column_stack(
        [field.to_numpy() for field in windows.flatten().flatten()]
    ).tolist()
    offsets = lengths_to_offsets(windows.value_lengths().to_numpy())
    all_spans, deduplicated_texts = [], []
    for row, data in enumerate(to_list(texts)):
        boundaries = []
        for start, end in ranges[offsets[row] : offsets[row + 1]]:
            if boundaries and start <= boundaries[-1]:
                boundaries[-1] = end + window - 1
            else:
                boundaries += [start, end + window - 1]
        all_spans.append(list(zip(boundaries[::2], boundaries[1::2])))
        gaps = zip([0, *boundaries[1::2]], [*boundaries[::2], len(data)])
        deduplicated_texts.append(b"".join(data[start:end] for start, end in gaps))
    columns = [
        pa.array(all_spans, windows.type),
        pa.array(deduplicated_texts, texts.type),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])


def _select_long_strings(
    docs: DataFrame, min_length: int, *extra_cols: str
) -> DataFrame:
    data = sanitized_text().cast("binary").alias("data")
    doc_id_hash = xxhash64("doc_id").alias("lot")
    strings = docs.select(
        *extra_cols, text_key(), data, lit(1).alias("copies"), doc_id_hash
    )
    return strings.filter(length("data") >= min_length)


def _find_repeated_spans(
    strings: DataFrame, window: int, initial_anchor_length: int, crowd: int
) -> DataFrame:
    anchor_lengths = [initial_anchor_length, window - window // 20, window]
    matches = _find_repeated_windows(strings, window, anchor_lengths, crowd)
    return matches.selectExpr("key", "copies", "sort_array(windows) AS spans")


def _encode_words_as_chars(texts: pa.Array) -> pa.StructArray:
    """Encode each text by hashing every word to a single character."""
    words, text_indices = split_words(texts)
    encoded_words = words.dictionary_encode()
    hashes = np.fromiter(
        map(zlib.crc32, to_list(encoded_words.dictionary.cast(pa.binary()))), np.uint32
    )
    code_points = (hashes % len(_WORD_CODE_POINTS) + _WORD_CODE_POINTS.start).astype(
        "<u2"
    )
    chars = code_points[encoded_words.indices.to_numpy()].tobytes().decode("utf-16-le")
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    encoded_texts = pa.array(
        [chars[start:end] for start, end in pairwise(offsets)], pa.string()
    )
    return pa.StructArray.from_arrays([encoded_texts], ["text"])


def _find_repeated_passages(docs: DataFrame, min_words: int, crowd: int) -> DataFrame:
    """Return ``key``, ``copies`` and ``n_passage_words`` for each distinct text with repeats."""
    window = _BYTES_PER_CODE_POINT * min_words
    texts = docs.select("doc_id", text_key().alias("text_key"), "text")
    encoded_texts = map_texts(
        texts, lambda batches: map(_encode_words_as_chars, batches), "text string"
    )
    strings = materialize(_select_long_strings(encoded_texts, window, "text_key"))
    matches = _find_repeated_spans(
        strings.drop("text_key"), window, max(window // 4, 1), crowd
    )
    # Sum the bytes covered by the window ranges, counting overlaps only once.
    covered_bytes_expr = f"""aggregate(spans, struct(0L AS size, 0L AS reach), (done, span) -> struct(
        done.size + span.end + {window - 1} - greatest(span.start, done.reach) AS size,
        span.end + {window - 1} AS reach)).size"""
    return (
        aggregate(strings, ["key", "text_key"], "count(*) AS copies")
        .join(matches.drop("copies"), "key")
        .selectExpr(
            "text_key", "copies", f"{covered_bytes_expr} DIV {_BYTES_PER_CODE_POINT}"
        )
        .toDF("key", "copies", "n_passage_words")
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    crowd: int = MAX_STRETCHES_PER_ANCHOR,
    min_words: int | None = None,
) -> DataFrame:
    """Add the repeated byte ranges (``spans``) and the remaining UTF-8 bytes (``kept``).

    A byte is removed if it belongs to a substring of ``min_length`` bytes that also occurs at
    another position, in the same document or another. All occurrences are removed, including the
    first, and a span boundary may split a multi-byte character. Nothing is removed from null, empty
    or shorter texts. Rows with the same text are duplicates regardless of their ids. ``crowd``
    limits the segments per anchor in a shard and does not affect results. Texts are never
    truncated, empty input gives empty output, and existing columns with the same name as an output
    column are overwritten.

    The byte-level search can miss repeated passages with short words or different line breaks. If
    ``min_words`` is set, the search also runs at word level, and ``n_passage_words`` counts the
    words in repeated passages of at least that many words. This pass compares words by hash, with
    a collision probability of 1 in 53,248, and does not remove any text.
    """
    if min_length < 2:
        raise ValueError(f"min_length must be at least 2, not {min_length}")
    spark = docs.sparkSession
    strings = _select_long_strings(docs, min_length)
    limit_arrow_batch_size(spark)
    findings = materialize_and_clean_up(
        spark, lambda: _find_repeated_spans(strings, min_length, min_length // 2, crowd)
    )
    defaults = {"spans": array().cast(_RANGES_SCHEMA)}
    if min_words:
        passages = materialize_and_clean_up(
            spark, lambda: _find_repeated_passages(docs, min_words, crowd)
        )
        findings = materialize(findings.join(passages, ["key", "copies"], "full"))
        defaults["n_passage_words"] = lit(0)

    def remove_spans(texts: pa.Array, windows: pa.Array) -> pa.Array:
        return _remove_repeated_spans(texts, windows, min_length)

    annotated_docs = join_findings(docs, findings, **defaults)
    remove_spans_udf = arrow_udf(
        remove_spans, f"spans {_RANGES_SCHEMA}, kept binary"
    ).asNondeterministic()
    return with_struct_fields(
        annotated_docs, remove_spans_udf(sanitized_text().cast("binary"), "spans")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes and count each document's words in repeats of over 50 words."""
    docs = read_input(spark, data_dir).select("doc_id", "text")
    n_bytes = octet_length(sanitized_text()).cast("long")
    return remove_repeats(docs, min_words=MIN_WORDS).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        expr("size(spans) > 0 OR n_passage_words > 0 AS has_repeats"),
        "n_passage_words",
        "spans",
        expr("make_valid_utf8(string(kept)) AS kept_text"),
    )
