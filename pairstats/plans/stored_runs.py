"""Derive new results from a stored run's stages without rereading the raw corpus.

Parsing and counting dominate a run's cost. Adding stopwords requires only the stored pair counts,
and changing the measure only the second join and decade totals. Both jobs verify the stages they
read, prune unneeded tag and span partitions, and leave the stored run unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.association import (
    alternative_measures,
    round_score,
    log_likelihood,
)
from pairstats.operators.bucketed_counts import BucketedCounts
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_DECADE, PAIR
from pairstats.operators.ranking import DEFAULT_TOP_K, top_k
from pairstats.operators.stopwords import Stopwords
from pairstats.operators.stored_counts import (
    match_decade_totals,
    get_stored_decade_totals,
    select_stored_pairs,
)
from pairstats.plans.full_run import (
    RunDescriptions,
    complete_run,
    run_all_stages,
    standard_settings,
)
from pairstats.plans.run_store import Run, RunStore
from pairstats.plans.settings import RunSettings, clean_setting
from pairstats.sources.raw_records import read_stopword_lines
from pairstats.sources.scratch import materialize, new_output_path
from pairstats.sources.stage_tables import DecadeRange


def _having(store: RunStore, run_id: str, *required_stages: str) -> list[Run]:
    """Return one ``Run`` per language. Raise if one lacks a stage, rather than skip it silently."""
    stages_by_run = store.finished_stages(run_id)
    if not stages_by_run:
        raise FileNotFoundError(f"there is no run {run_id!r} under {store.base}")
    for run, completed_stages in stages_by_run.items():
        if missing := [
            stage for stage in required_stages if stage not in completed_stages
        ]:
            raise FileNotFoundError(f"{run} has not stored {' and '.join(missing)}")
    return sorted(stages_by_run)


def _count_dropped(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count the pairs and occurrences read and dropped, per run and language."""
    signed_df = before_df.selectExpr("*", "1 AS sign").unionByName(
        after_df.selectExpr("*", "-1 AS sign")
    )
    return aggregate(
        signed_df,
        Run._fields,
        "count_if(sign > 0) AS pairs_read",
        "sum(sign) AS pairs_dropped",
        "sum(if(sign > 0, c12, 0)) AS occurrences_read",
        "sum(sign * c12) AS occurrences_dropped",
    )


def derive_run(
    store: RunStore,
    source_run_id: str,
    run_id: str,
    extra_stopwords: Stopwords | None = None,
    decades: DecadeRange | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Write a new full run from another run's pair counts and return its top-k lists.

    The result matches processing the raw records for ``decades`` with ``extra_stopwords`` added to
    the source run's stopwords: all totals are recomputed from the remaining pairs. The source's
    downstream stages are not read, so this can also rebuild a run in which one of them is corrupt.

    Like any run, it resumes when restarted and rejects changed settings.
    """
    run_id = clean_setting("run_id", run_id)
    if run_id == source_run_id:
        raise ValueError(f"the new run needs another id than {source_run_id!r}")
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    digests = extra_stopwords.digests() if extra_stopwords else {}
    settings_by_run = {
        Run(run_id, lang): {
            "source_run": source_run_id,
            "stopwords": digests.get(lang),
            "decades": decades and list(decades),
            "k": k,
        }
        for _, lang in _having(store, source_run_id, "counts")
    }

    def write_derived_counts(new_runs: RunDescriptions) -> None:
        source_runs = [Run(source_run_id, run.lang) for run in new_runs]
        counts_df = store.read(source_runs, "counts", decades=decades)
        pairs_df = select_stored_pairs(counts_df).withColumn("run_id", lit(run_id))
        filtered_df = (
            materialize(extra_stopwords.drop(pairs_df)) if extra_stopwords else pairs_df
        )
        store.write_counts(
            new_runs,
            BucketedCounts.of(filtered_df),
            lambda _: _count_dropped(pairs_df, filtered_df),
        )

    return complete_run(store, settings_by_run, write_derived_counts, k)


def _scores_by_measure(measures: Sequence[str]) -> Column:
    """Build a map column from each measure's name to the pair's score."""
    supported = {"llr": log_likelihood(), **alternative_measures()}
    if not measures or not set(measures) <= supported.keys():
        raise ValueError(
            f"the measures must be some of {', '.join(supported)}, not {list(measures)}"
        )
    names = sorted(set(measures))
    return map_from_arrays(lit(names), array(*(supported[name] for name in names)))


def rerank_run(
    store: RunStore,
    run_id: str,
    measures: Sequence[str],
    min_count: int = 1,
    decades: DecadeRange | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return a stored run's top ``k`` pairs by ``score`` per language, decade and ``measure``.

    Pairs with fewer than ``min_count`` occurrences or an undefined score are not ranked, but still
    count toward the totals. Ties are broken by the words. The pairs are scanned once for all
    measures, and only each task's top rows are shuffled.
    """
    score_map = _scores_by_measure(measures)
    runs = _having(store, run_id, "counts", "join2")
    pairs_df = store.read(runs, "join2", decades=decades).filter(
        col("c12") >= min_count
    )
    matched_df = match_decade_totals(
        pairs_df, get_stored_decade_totals(store.read(runs, "counts"))
    )
    scored_df = matched_df.select(
        *BY_DECADE, *PAIR, "c12", explode(score_map).alias("measure", "score")
    )
    group_keys = [*BY_DECADE, "measure"]
    order_by = [round_score("score").desc(), *PAIR]
    ranked_df = top_k(scored_df.filter("score IS NOT NULL"), group_keys, order_by, k)
    return ranked_df.select(*group_keys, "rank", *PAIR, "c12", "score")


def _get_standard_run(corpus: Corpus) -> tuple[RunStore, str]:
    settings = RunSettings(
        standard_settings(corpus), new_output_path(corpus.spark, "runs")
    )
    run_all_stages(corpus.spark, settings)
    return RunStore(corpus.spark, settings.output_base), settings.run_id


@query
def top_pairs_derived_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive top-k lists from stored counts, adding custom stopwords to the standard ones."""
    corpus = Corpus(spark, data_dir)
    extra_stopwords = Stopwords.from_lines(
        read_stopword_lines(spark, corpus.path("custom_stopword_lines"))
    )
    store, run_id = _get_standard_run(corpus)
    return derive_run(store, run_id, f"{run_id}-derived", extra_stopwords)


@query
def top_pairs_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank a stored run's pairs with at least five occurrences by Dice, PMI and t-score."""
    return rerank_run(
        *_get_standard_run(Corpus(spark, data_dir)), ["dice", "pmi", "t_score"], 5
    )
