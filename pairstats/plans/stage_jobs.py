"""The five pipeline stages as standalone jobs that exchange tab-separated text.

An input is a folder or glob of text files, a table of lines, or a stage folder from a full run.
A job fails if its output already exists, or if a published input is incomplete, corrupt or from
the wrong stage. Output is committed only once its manifest is written. Jobs after the first write
one ``run_id=...`` partition per run. Each job returns the rows it wrote.
"""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.operators.counts import select_kept_pairs, run_counters, tagged_counts
from pairstats.operators.ranking import DEFAULT_TOP_K, top_pairs
from pairstats.operators.stored_counts import (
    BY_RUN,
    join_first_word,
    join_second_word,
    match_decade_totals,
    score_matched,
    get_stored_decade_totals,
)
from pairstats.plans.full_run import TOP_LIST_COLUMNS, standard_settings, tally
from pairstats.plans.settings import CountSettings
from pairstats.sources.manifests import publishing
from pairstats.sources.reports import REPORT_NAME, write_report
from pairstats.sources.scratch import materialize, new_output_path
from pairstats.sources.stage_files import (
    COUNT_LINES,
    JOIN1_LINES,
    JOIN2_LINES,
    SCORE_LINES,
    LineLayout,
    read_decade_totals,
    read_run_lines,
    read_stage,
    write_count_lines,
    write_result_files,
    write_run_lines,
)
from pairstats.sources.stage_tables import DecadeRange


def report_counters(
    tally_df: DataFrame, counts_df: DataFrame, folder: str
) -> DataFrame:
    """Write one counters report per language to ``folder`` and return the counters."""
    counters_df = materialize(run_counters(tally_df, counts_df))
    for row in counters_df.collect():
        report = row.asDict()
        file_name = f"_{quote(report.pop('lang'), safe='')}{REPORT_NAME}"
        write_report(counters_df.sparkSession, f"{folder}/{file_name}", report)
    return counters_df


def run_counts(
    spark: SparkSession, settings: CountSettings, output: str, **facts: object
) -> DataFrame:
    """Stage 1: aggregate raw records into pair counts, word totals and decade totals."""
    with publishing(spark, output, content=COUNT_LINES.stage, **facts) as staging_path:
        tally_df = tally(spark, settings)
        counts_df = materialize(tagged_counts(select_kept_pairs(tally_df)))
        write_count_lines(counts_df, staging_path)
        report_counters(tally_df, counts_df, staging_path)
    return counts_df


def run_join_first_word(spark: SparkSession, counts: str, output: str) -> DataFrame:
    """Stage 2: join each stored pair to its first word's total."""
    joined_df = join_first_word(read_stage(spark, counts, COUNT_LINES))
    return _store_lines(joined_df, JOIN1_LINES, output)


def run_join_second_word(
    spark: SparkSession, pairs: str, counts: str, output: str
) -> DataFrame:
    """Stage 3: join each pair from the first join to its second word's total."""
    joined_df = join_second_word(
        read_stage(spark, pairs, JOIN1_LINES), read_stage(spark, counts, COUNT_LINES)
    )
    return _store_lines(joined_df, JOIN2_LINES, output)


def _store_lines(df: DataFrame, layout: LineLayout, output: str) -> DataFrame:
    with publishing(df.sparkSession, output, content=layout.stage) as staging_path:
        write_run_lines(df, layout, staging_path)
    return read_run_lines(df.sparkSession, layout, output)


def run_scores(spark: SparkSession, joined: str, counts: str, output: str) -> DataFrame:
    """Stage 4: join pairs to their decade totals, score them and report the unmatched count."""
    with publishing(spark, output, content=SCORE_LINES.stage) as staging_path:
        pairs_df = read_stage(spark, joined, JOIN2_LINES)
        totals_df = get_stored_decade_totals(read_decade_totals(spark, counts))
        columns = ["run_id", *JOIN2_LINES.columns, "n"]
        matched_df = materialize(
            match_decade_totals(pairs_df, totals_df).selectExpr(*columns)
        )
        scored_df = score_matched(matched_df)
        write_run_lines(scored_df, SCORE_LINES, staging_path)
        num_pairs, num_with_total = matched_df.selectExpr(
            "count(*)", "count_if(n > 0)"
        ).first()
        counters = {
            "n_loaded": totals_df.count(),
            "pairs_with_n": num_with_total,
            "pairs_missing_n": num_pairs - num_with_total,
        }
        write_report(spark, f"{staging_path}/{REPORT_NAME}", counters)
    return scored_df


def run_top_pairs(
    spark: SparkSession,
    scores: str,
    output: str,
    k: int = DEFAULT_TOP_K,
    decades: DecadeRange | None = None,
) -> DataFrame:
    """Stage 5: write the top ``k`` pairs per decade to one sorted file per run and language.

    ``decades`` is an inclusive (first, last) range; other decades of a full run are not read.
    """
    with publishing(spark, output, content=SCORE_LINES.stage) as staging_path:
        ranked_df = top_pairs(
            read_stage(spark, scores, SCORE_LINES, decades=decades), BY_RUN, k
        )
        ranked_df = materialize(ranked_df.selectExpr("run_id", *TOP_LIST_COLUMNS))
        write_result_files(ranked_df, ["run_id", "lang"], staging_path)
    return ranked_df


@query
def counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 1 only: write pair counts, word totals and decade totals from the raw records."""
    settings = standard_settings(Corpus(spark, data_dir))
    return run_counts(spark, settings, new_output_path(spark, "counts"))


@query
def counts_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records a run reads, drops and keeps, and the reduction from aggregation."""
    tally_df = tally(spark, standard_settings(Corpus(spark, data_dir)))
    counts_df = tagged_counts(select_kept_pairs(tally_df))
    return report_counters(tally_df, counts_df, new_output_path(spark, "reports"))


@query
def join_first_word_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 2 only: join each stored pair to its first word's total."""
    counts_path = Corpus(spark, data_dir).path("count_lines")
    return run_join_first_word(spark, counts_path, new_output_path(spark, "join1"))


@query
def join_second_word_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 3 only: join each pair from the first join to its second word's total."""
    corpus = Corpus(spark, data_dir)
    pairs_path = corpus.path("join1_lines")
    counts_path = corpus.path("count_lines")
    return run_join_second_word(
        spark, pairs_path, counts_path, new_output_path(spark, "join2")
    )


@query
def llr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 4 only: add the decade total and log-likelihood ratio to each joined pair."""
    corpus = Corpus(spark, data_dir)
    joined_path = corpus.path("join2_lines")
    counts_path = corpus.path("count_lines")
    return run_scores(spark, joined_path, counts_path, new_output_path(spark, "scores"))


@query
def top_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 5 only: select the top 100 stored scores per run, language and decade."""
    scores_path = Corpus(spark, data_dir).path("score_lines")
    return run_top_pairs(spark, scores_path, new_output_path(spark, "top"))
