"""Approximate distinct counts of pairs and words, using mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE
from pairstats.sources.scratch import new_output_path
from pairstats.sources.tables import write_and_read_table


def sketch_decades(records_df: DataFrame, precision: int = 14) -> DataFrame:
    """Build pair and word sketches per language and decade (by default 16 KiB each, ~0.8% error)."""

    def build_hll_expr(*columns: str) -> str:
        return f"hll_sketch_agg(xxhash64({', '.join(columns)}), {precision})"

    return aggregate(
        records_df,
        BY_DECADE,
        "count(*) AS kept_rows",
        f"{build_hll_expr('w1', 'w2')} AS pairs",
        f"hll_union({build_hll_expr('w1')}, {build_hll_expr('w2')}) AS words",
    )


def estimate_sizes(sketches_df: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct pairs and words per decade, century and overall."""
    periods_expr = (
        "stack(3, 'decade', int(decade), 'century', int(decade - decade % 100), 'all', 0) "
        "AS (grain, period_start)"
    )
    return aggregate(
        sketches_df.selectExpr("*", periods_expr),
        ["lang", "grain", "period_start"],
        "sum(kept_rows) AS kept_rows",
        "hll_sketch_estimate(hll_union_agg(pairs)) AS pairs_estimate",
        "hll_sketch_estimate(hll_union_agg(words)) AS words_estimate",
    )


@query
def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pairs and words per decade, century and language."""
    sketches_df = sketch_decades(Corpus(spark, data_dir).kept_rows())
    return estimate_sizes(
        write_and_read_table(sketches_df, new_output_path(spark, "vocabulary-sketches"))
    )
