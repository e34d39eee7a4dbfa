"""End-to-end pipeline from raw records to top-k lists, persisting every stage."""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.operators.bucketed_counts import BucketedCounts
from pairstats.operators.counts import (
    BY_DECADE,
    select_kept_pairs,
    run_counters,
    tally_records,
)
from pairstats.operators.ranking import DEFAULT_TOP_K
from pairstats.operators.stopwords import Stopwords
from pairstats.operators.top_lists import rank_counts
from pairstats.plans.resume import RunFinisher
from pairstats.plans.run_store import Run, RunStore
from pairstats.plans.settings import CountSettings, RunSettings, select_languages
from pairstats.sources.scratch import materialize, new_output_path

TOP_LIST_COLUMNS = ("lang", "decade", "rank", "w1", "w2", "llr")

# Maps each language of a run to the settings that determine its results.
RunDescriptions = Mapping[Run, Mapping[str, object]]


def tally(
    spark: SparkSession, settings: CountSettings, stopwords: Stopwords | None = None
) -> DataFrame:
    """Materialize pair counts and counters in a single scan of the raw records."""
    stopwords = stopwords or settings.read_stopwords(spark)
    return materialize(
        tally_records(settings.read_records(spark), stopwords, settings.include_key)
    )


def rank_records(
    spark: SparkSession, settings: CountSettings, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute the same lists as :func:`run_all_stages` without persisting intermediate stages."""
    return rank_counts(
        select_kept_pairs(tally(spark, settings)), BY_DECADE, k
    ).selectExpr(*TOP_LIST_COLUMNS)


def complete_run(
    store: RunStore,
    runs: RunDescriptions,
    write_counts: Callable[[RunDescriptions], None],
    k: int,
) -> DataFrame:
    """Complete one run and return its top-k lists.

    ``write_counts`` is called for the languages that have no counts yet. Completed stages are
    reused; an error is raised if they were written with different settings.
    """
    (run_id,) = {run.run_id for run in runs}
    completed = store.finished_stages(run_id)
    for run in runs.keys() & completed.keys():
        store.require_settings(run, runs[run])
    if new_runs := {
        run: description for run, description in runs.items() if run not in completed
    }:
        write_counts(new_runs)
    RunFinisher(
        store, {run: completed.get(run, {"counts"}) for run in runs}, k
    ).finish()
    return store.read(list(runs), "top").selectExpr(*TOP_LIST_COLUMNS)


def run_all_stages(spark: SparkSession, settings: RunSettings) -> DataFrame:
    """Count, join, score and rank under ``base/lang/run id/stage``, and return the top-k lists.

    Each stage processes the selected languages together. Stages completed by an earlier attempt
    with the same run id are reused; an error is raised if its settings or stopwords differ.
    Nothing else under the base path is modified.
    """
    store = RunStore(spark, settings.output_base)
    stopwords = settings.counting.read_stopwords(spark)
    runs = {
        Run(settings.run_id, lang): description
        for lang, description in settings.describe(stopwords).items()
    }

    def write_counts(new_runs: RunDescriptions) -> None:
        count_settings = replace(
            settings.counting, languages=tuple(run.lang for run in new_runs)
        )
        aggregated = tally(spark, count_settings, stopwords)
        run_id = lit(settings.run_id)
        store.write_counts(
            new_runs,
            BucketedCounts.of(
                select_kept_pairs(aggregated).withColumn("run_id", run_id)
            ),
            lambda counts: run_counters(aggregated, counts).withColumn(
                "run_id", run_id
            ),
        )

    return complete_run(store, runs, write_counts, settings.k)


def standard_settings(corpus: Corpus, **overrides: object) -> CountSettings:
    """Build count settings for a corpus's raw records and standard stopword lists."""
    return CountSettings(
        corpus.path("ngram_records"), corpus.path("stopword_lines"), **overrides
    )


@query
def top_pairs_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 pairs by association per language and decade, persisting every stage."""
    count_settings = standard_settings(Corpus(spark, data_dir))
    return run_all_stages(
        spark, RunSettings(count_settings, new_output_path(spark, "runs"))
    )


@query
def top_pairs_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same lists as the full run without persisting intermediate stages."""
    return rank_records(spark, standard_settings(Corpus(spark, data_dir)))


@query
def top_pairs_one_language(
    spark: SparkSession, data_dir: str, languages: str = " HE ,xx,he"
) -> DataFrame:
    """Run the full pipeline for the selected languages only.

    ``languages`` is normalized first, so messy input like the default is accepted.
    """
    count_settings = standard_settings(
        Corpus(spark, data_dir), languages=select_languages(languages)
    )
    return run_all_stages(
        spark, RunSettings(count_settings, new_output_path(spark, "runs"))
    )


@query
def top_pairs_custom_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with custom stopword lists of any size overriding the standard ones."""
    corpus = Corpus(spark, data_dir)
    count_settings = standard_settings(
        corpus, custom_stopwords=corpus.path("custom_stopword_lines")
    )
    return run_all_stages(
        spark, RunSettings(count_settings, new_output_path(spark, "runs"))
    )
