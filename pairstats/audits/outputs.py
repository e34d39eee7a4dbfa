"""Audit published job outputs at the file level and the row level."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.operators.columns import aggregate
from pairstats.operators.stored_counts import BY_RUN, select_stored_pairs
from pairstats.plans.full_run import run_all_stages, standard_settings
from pairstats.plans.run_store import STAGES, RunStore
from pairstats.plans.settings import RunSettings
from pairstats.sources.manifests import find_inputs
from pairstats.sources.scratch import new_output_path
from pairstats.sources.stage_tables import DecadeRange
from pairstats.sources.tables import create_literal_df


def audit_outputs(spark: SparkSession, pattern: str) -> DataFrame:
    """Report each output's ``state`` and ``faults`` at or under a path; part files are not read."""
    outputs = filter(None, (source.output for source in find_inputs(spark, pattern)))
    rows = [
        (
            o.folder,
            o.facts.get("content"),
            o.state,
            len(o.parts),
            sum(o.parts.values()),
            o.faults,
        )
        for o in outputs
    ]
    schema = "folder string, content string, state string, parts int, bytes bigint"
    return create_literal_df(spark, rows, f"{schema}, faults array<string>")


def reconcile_stages(store: RunStore, decades: DecadeRange | None = None) -> DataFrame:
    """Report stage row counts and cross-stage consistency for each decade of each completed run.

    Stages are consistent if the pair counts and both marginal totals each sum to ``n``, both joins
    and the scores contain exactly the counted pairs, and the top-k output is non-empty and has no
    more rows than there are pairs. Pairs are compared by checksum, so each stage is scanned once
    and only aggregates are shuffled.
    """
    completed_runs = [
        run for run, stages in store.finished_stages().items() if stages == set(STAGES)
    ]
    read_stage = partial(store.read, completed_runs, decades=decades)
    counts = read_stage("counts")
    stage_dfs = {
        "pairs": select_stored_pairs(counts),
        "joined_first": read_stage("join1"),
        "joined_second": read_stage("join2"),
        "scored": read_stage("scores").selectExpr("*", "0L AS c12"),
        "listed": read_stage("top").selectExpr("*", "0L AS c12"),
    }
    totals = counts.filter("tag != 'C12'").selectExpr(
        *BY_RUN, "tag", "count", "0L AS digest"
    )
    tagged_dfs = (
        df.selectExpr(*BY_RUN, f"'{name}'", "c12", "xxhash64(w1, length(w1), w2)")
        for name, df in stage_dfs.items()
    )
    summary_expr = "struct(count(*) AS rows, sum(count) AS total, bit_xor(digest) AS digest) AS sums"
    summaries = aggregate(
        reduce(DataFrame.union, tagged_dfs, totals), [*BY_RUN, "tag"], summary_expr
    )
    pivot_exprs = (
        f"max(if(tag = '{tag}', sums, NULL)) AS {tag}"
        for tag in (*stage_dfs, "C1", "C2")
    )
    invariants = [
        *(
            f"{tag}.total = n"
            for tag in ("pairs", "joined_first", "joined_second", "C1", "C2")
        ),
        *(
            f"{name}.rows = pairs.rows AND {name}.digest = pairs.digest"
            for name in ("joined_first", "joined_second", "scored")
        ),
        "listed.rows <= pairs.rows",
    ]
    grand_total_expr = "max(if(tag = 'N', sums.total, NULL)) AS n"
    return aggregate(summaries, BY_RUN, grand_total_expr, *pivot_exprs).selectExpr(
        *BY_RUN,
        "n",
        "ifnull(C1.rows, 0) AS first_words",
        "ifnull(C2.rows, 0) AS second_words",
        *(f"ifnull({name}.rows, 0) AS {name}" for name in stage_dfs),
        f"({' AND '.join(invariants)}) IS TRUE AS agrees",
    )


@query
def stored_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all stages of a full run have consistent pairs and totals in each decade."""
    settings = RunSettings(
        standard_settings(Corpus(spark, data_dir)), new_output_path(spark, "runs")
    )
    run_all_stages(spark, settings)
    return reconcile_stages(RunStore(spark, settings.output_base)).drop("run_id")
