"""Import and merge stored counts from earlier runs, whose raw records may no longer exist."""

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, PAIR, tagged_counts
from pairstats.operators.ranking import DEFAULT_TOP_K
from pairstats.operators.stored_counts import (
    BY_RUN,
    deduplicate_totals,
    select_stored_pairs,
)
from pairstats.operators.top_lists import rank_counts
from pairstats.sources.manifests import publishing
from pairstats.sources.reports import REPORT_NAME, write_report
from pairstats.sources.scratch import materialize, new_output_path
from pairstats.sources.stage_files import (
    COUNT_LINES,
    read_stage,
    read_stage_lines,
    write_count_lines,
)
from pairstats.sources.tables import write_and_read_table


def import_counts(spark: SparkSession, counts: str, output: str) -> DataFrame:
    """Write count lines to a typed table, and report skipped lines and overridden totals.

    ``counts`` is a directory or glob of text files, or a table of lines.
    """
    parsed = materialize(
        COUNT_LINES.parse_all(read_stage_lines(spark, counts, COUNT_LINES))
    )
    valid_rows = parsed.filter("well_formed").drop("well_formed")
    deduplicated = valid_rows.filter("tag = 'C12'").union(
        deduplicate_totals(valid_rows.filter("tag != 'C12'"))
    )
    table = write_and_read_table(deduplicated, output)
    num_read, num_valid = parsed.selectExpr("count(*)", "count_if(well_formed)").first()
    counters = {
        "lines_read": num_read,
        "lines_skipped": num_read - num_valid,
        "totals_overridden": num_valid - table.count(),
    }
    write_report(spark, f"{output}/{REPORT_NAME}", counters)
    return table


def merge_runs(
    spark: SparkSession, counts: str, output: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Sum pair counts across runs, write them with recomputed totals, and rank the result.

    Each directory of text files is a separate run. Stored totals are ignored, and duplicate pairs
    within a run are resolved by keeping the last one written.
    """
    with publishing(spark, output, content=COUNT_LINES.stage) as staging_path:
        stored_counts = read_stage(spark, counts, COUNT_LINES, run_per_folder=True)
        pairs = select_stored_pairs(stored_counts).filter("c12 > 0")
        if "line_id" in pairs.columns:
            pairs = aggregate(pairs, [*BY_RUN, *PAIR], "max_by(c12, line_id) AS c12")
        merged = materialize(
            aggregate(pairs, [*BY_DECADE, *PAIR], "sum(c12) AS c12", "count(*) AS runs")
        )
        write_count_lines(tagged_counts(merged), staging_path)
    ranked = rank_counts(merged, BY_DECADE, k)
    return ranked.selectExpr(*BY_DECADE, "rank", *PAIR, "c12", "runs", "llr")


@query
def read_tagged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stored count lines as a typed table, dropping malformed lines and overridden totals."""
    counts_path = Corpus(spark, data_dir).path("count_lines")
    return import_counts(spark, counts_path, new_output_path(spark, "tagged-counts"))


@query
def merge_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-k lists over several runs' combined corpora using only their stored counts."""
    counts_path = Corpus(spark, data_dir).path("count_lines")
    return merge_runs(spark, counts_path, new_output_path(spark, "merged-counts"))
