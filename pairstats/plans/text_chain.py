"""Run the five text jobs sequentially, so external tools can read the stage outputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.operators.counts import BY_DECADE
from pairstats.operators.ranking import top_pairs
from pairstats.plans.full_run import TOP_LIST_COLUMNS, standard_settings
from pairstats.plans.run_store import STAGES, escape_folder_name
from pairstats.plans.settings import RunSettings
from pairstats.plans.stage_jobs import (
    run_counts,
    run_join_first_word,
    run_join_second_word,
    run_scores,
    run_top_pairs,
)
from pairstats.sources.filesystem import FileSystem
from pairstats.sources.manifests import (
    PublishedOutput,
    set_aside,
    find_incomplete_moves,
)
from pairstats.sources.scratch import new_output_path, working_scope
from pairstats.sources.stage_files import SCORE_LINES, read_stage


def run_text_stages(spark: SparkSession, settings: RunSettings) -> DataFrame:
    """Write ``base/run id/stage`` as text for all selected languages and return the top-k lists.

    The pipeline stops at the first failed job. Restarting with the same run id quarantines any
    incomplete stage and reuses the completed ones. It fails before any processing if a stage has
    missing or unexpected files, or if the settings or stopwords have changed since the run began.
    """
    run_path = f"{settings.output_base}/{escape_folder_name(settings.run_id)}"
    counts_path, join1_path, join2_path, scores_path, top_path = (
        f"{run_path}/{stage}" for stage in STAGES[:-1]
    )
    settings_by_lang = settings.describe(settings.counting.read_stopwords(spark))
    jobs = {
        counts_path: partial(
            run_counts,
            spark,
            settings.counting,
            counts_path,
            started_with=settings_by_lang,
        ),
        join1_path: partial(run_join_first_word, spark, counts_path, join1_path),
        join2_path: partial(
            run_join_second_word, spark, join1_path, counts_path, join2_path
        ),
        scores_path: partial(run_scores, spark, join2_path, counts_path, scores_path),
        top_path: partial(run_top_pairs, spark, scores_path, top_path, settings.k),
    }
    fs = FileSystem(spark, run_path)
    for incomplete_path in find_incomplete_moves(fs, run_path):
        set_aside(fs, incomplete_path)
    published_outputs = {
        path: output for path in jobs if (output := PublishedOutput.at(fs, path))
    }
    for output in published_outputs.values():
        output.require_whole()
        if output.facts.get("started_with", settings_by_lang) != settings_by_lang:
            raise ValueError(f"{run_path} was started with other settings")

    for path, job in jobs.items():
        if path not in published_outputs:
            with working_scope(spark):
                job()
    top_df = read_stage(spark, top_path, SCORE_LINES)
    return top_pairs(top_df, BY_DECADE, settings.k).select(*TOP_LIST_COLUMNS)


@query
def top_pairs_text_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full run's top-k lists with five text jobs, each verifying its upstream stage."""
    count_settings = standard_settings(Corpus(spark, data_dir))
    return run_text_stages(
        spark, RunSettings(count_settings, new_output_path(spark, "text-runs"))
    )
