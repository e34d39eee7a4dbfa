"""Estimate any pair's frequency with a Count-Min sketch (Cormode and Muthukrishnan 2005).

The sketch has ``DEPTH`` x ``WIDTH`` counters per language regardless of corpus size, stored in
fixed-length blocks. It never undercounts. The probability of overcounting by more than a fraction
e of the language's total is at most (e * WIDTH) ** -DEPTH: under 0.1% for e = 0.00001.
"""

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_LANG, PAIR
from pairstats.operators.skew import join_summary
from pairstats.sources.scratch import new_output_path
from pairstats.sources.tables import write_and_read_table

DEPTH = 3
WIDTH_BITS = 20
WIDTH = 1 << WIDTH_BITS
BLOCK = 256


def _with_sketch_cells(pairs_df: DataFrame) -> DataFrame:
    """Explode each pair to one cell per sketch row, using disjoint bits of a single 64-bit hash."""
    index_exprs = ", ".join(
        f"int({sketch_row * WIDTH} + (shiftright(digest, {sketch_row * WIDTH_BITS}) & {WIDTH - 1}))"
        for sketch_row in range(DEPTH)
    )
    hashed_df = pairs_df.selectExpr("*", "xxhash64(w1, w2) AS digest")
    return hashed_df.selectExpr(
        "*", f"explode(array({index_exprs})) AS counter"
    ).selectExpr(
        *pairs_df.columns,
        f"int(counter DIV {BLOCK}) AS block",
        f"counter % {BLOCK} AS place",
    )


def build_sketch(records_df: DataFrame) -> DataFrame:
    """Build a sketch of ``lang``, ``block`` and ``weights``, mergeable by element-wise addition."""
    # Seed the last offset of every block with zero, so all blocks exist and have full length.
    padding_df = aggregate(records_df, BY_LANG, "0L AS occurrences").selectExpr(
        "*",
        f"explode(sequence(0, {DEPTH * WIDTH // BLOCK - 1})) AS block",
        f"{BLOCK - 1} AS place",
    )
    cells_df = padding_df.union(
        _with_sketch_cells(records_df).select(padding_df.columns)
    )
    counters_df = aggregate(
        cells_df, ["lang", "block", "place"], "sum(occurrences) AS weight"
    )
    sparse_expr = "sort_array(collect_list(struct(place, weight))) AS used"
    zero_fill_expr = (
        "array_repeat(0L, counter.place - ifnull(get(used, i - 1).place + 1, 0))"
    )
    dense_expr = f"flatten(transform(used, (counter, i) -> concat({zero_fill_expr}, array(counter.weight))))"
    blocks_df = aggregate(counters_df, ["lang", "block"], sparse_expr)
    return blocks_df.selectExpr("lang", "block", f"{dense_expr} AS weights")


def estimate_counts(sketch_df: DataFrame, query_pairs_df: DataFrame) -> DataFrame:
    """Return each distinct queried pair with its ``count_estimate`` and its language's exact ``n``."""
    pair_keys = [*BY_LANG, *PAIR]
    query_cells_df = _with_sketch_cells(query_pairs_df.select(*pair_keys).distinct())
    # Force a sort-merge join: zeros compress so well that Spark would try to broadcast the sketch.
    joined_df = query_cells_df.join(sketch_df.hint("merge"), ["lang", "block"], "left")
    estimates_df = aggregate(
        joined_df, pair_keys, "min(ifnull(weights[place], 0)) AS count_estimate"
    )
    total_expr = "sum(aggregate(weights, 0L, (sum, weight) -> sum + weight)) AS n"
    totals_df = aggregate(
        sketch_df.filter(f"block < {WIDTH // BLOCK}"), BY_LANG, total_expr
    )
    return join_summary(estimates_df, totals_df, BY_LANG, "left").fillna(0, "n")


@query
def approx_pair_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the counts of the labeled pairs using only a stored Count-Min sketch."""
    corpus = Corpus(spark, data_dir)
    sketch_df = write_and_read_table(
        build_sketch(corpus.kept_rows()), new_output_path(spark, "pair-sketch")
    )
    return estimate_counts(sketch_df, corpus.table("pair_labels"))
