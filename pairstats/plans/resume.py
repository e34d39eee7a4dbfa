"""Resume runs from their last completed stage without reading the raw corpus."""

import logging
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.periods import FIRST_YEAR, LAST_YEAR
from pairstats.operators.bucketed_counts import (
    attach_first_totals,
    attach_second_totals,
)
from pairstats.operators.ranking import DEFAULT_TOP_K, top_pairs
from pairstats.operators.stored_counts import (
    BY_RUN,
    join_first_word,
    join_second_word,
    match_decade_totals,
    score_matched,
    scoring_counters,
    get_stored_decade_totals,
)
from pairstats.plans.run_store import LAYOUTS, STAGES, Run, RunStore, select_runs
from pairstats.session import rows_per_slice
from pairstats.sources.scratch import new_output_path
from pairstats.sources.stage_files import read_decade_totals, read_stage_lines
from pairstats.sources.stage_tables import plan_spans
from pairstats.sources.tables import create_literal_df

log = logging.getLogger(__name__)


@dataclass
class RunFinisher:
    """Writes missing stages, each as one Spark job over all runs that need it.

    ``stored`` maps each run to its completed stages in the store. A run may also resume from
    external stages: ``left_rows`` holds their rows, and ``origins`` each run's last external stage.
    ``left_totals`` is an optional, cheaper source for the N rows of the external counts, and
    ``left_spans`` gives the decade spans used to write output derived from external stages.
    """

    store: RunStore
    stored: dict[Run, set[str]]
    k: int = DEFAULT_TOP_K
    origins: Mapping[Run, str] = field(default_factory=dict)
    left_rows: Mapping[str, DataFrame] = field(default_factory=dict)
    left_totals: DataFrame | None = None
    left_spans: Sequence[int] = ()

    def finish(self) -> None:
        """Complete all runs. A failed stage stops its run; the first error is raised at the end."""
        errors: dict[str, Exception] = {}
        for stage_index, stage in enumerate(STAGES):
            pending_runs = [
                run
                for run in sorted({*self.stored, *self.origins})
                if run.run_id not in errors
                and STAGES.index(self.last_stage(run)) < stage_index
            ]
            if pending_runs:
                errors |= self._write_or_isolate(stage, pending_runs)
        if errors:
            raise next(iter(errors.values()))

    def last_stage(self, run: Run) -> str:
        """Return the run's latest available stage, whether in the store or external."""
        return max(
            [*self.stored.get(run, ()), self.origins.get(run, STAGES[0])],
            key=STAGES.index,
        )

    def _write_or_isolate(self, stage: str, runs: list[Run]) -> dict[str, Exception]:
        """Write the stage for all runs, retrying per run id on failure. Return errors by run id."""
        run_ids = sorted({run.run_id for run in runs})
        try:
            self._write(stage, runs)
        except (OSError, Py4JError, PySparkException) as error:
            if len(run_ids) == 1:
                log.error("run %s failed in stage %s", run_ids[0], stage)
                return {run_ids[0]: error}
            errors = {}
            for run_id in run_ids:
                errors |= self._write_or_isolate(
                    stage, [r for r in runs if r.run_id == run_id]
                )
            return errors
        for run in runs:
            self.stored[run] = self.stored.get(run, set()) | {stage}
        return {}

    def _write(self, stage: str, runs: list[Run]) -> None:
        previous_stage = STAGES[STAGES.index(stage) - 1]
        spans = self.store.spans(self._having(previous_stage, runs), previous_stage)
        if self._having(previous_stage, runs) != runs:
            spans = sorted({*spans, *self.left_spans})
        if stage in ("join1", "join2"):
            # Buckets were sized only for the languages counted together, so join each set separately.
            runs_by_bucketing = defaultdict(list)
            for run in runs:
                num_buckets = self._count_facts(run).get("buckets")
                runs_by_bucketing[
                    (run.run_id, num_buckets) if num_buckets else None
                ].append(run)
            with ExitStack() as stack:
                dfs = [
                    self._joined(stage, run_group, stack)
                    for run_group in runs_by_bucketing.values()
                ]
                self.store.write(runs, stage, reduce(DataFrame.union, dfs), spans)
            return
        rows = self._read(previous_stage, runs)
        if stage == "scores":
            totals = get_stored_decade_totals(
                self._read("counts", runs, totals_only=True)
            )
            scored = score_matched(match_decade_totals(rows, totals))
            self.store.write(
                runs, stage, scored, spans, lambda _: scoring_counters(rows, totals)
            )
        elif stage == "top":
            self.store.write(runs, stage, top_pairs(rows, BY_RUN, self.k))
        else:
            self.store.write_results(runs, rows)

    def _joined(self, stage: str, runs: list[Run], stack: ExitStack) -> DataFrame:
        """Build a join stage for runs that share a bucket count or are all unbucketed."""
        num_buckets = self._count_facts(runs[0]).get("buckets")
        has_slices = any(self._count_facts(run).get("has_slices") for run in runs)

        def read_bucketed(tag: str) -> DataFrame:
            return stack.enter_context(self.store.buckets(runs, tag))

        if stage == "join1" and num_buckets:
            joined = attach_first_totals(
                read_bucketed("C12"), read_bucketed("C1"), has_slices
            )
        elif stage == "join1":
            joined = join_first_word(self._read("counts", runs))
        elif num_buckets:
            pairs = self._read("join1", runs)
            joined = attach_second_totals(
                pairs, read_bucketed("C2"), num_buckets, has_slices
            )
        else:
            joined = join_second_word(
                self._read("join1", runs), self._read("counts", runs)
            )
        return joined.select("run_id", *LAYOUTS[stage].columns)

    def _count_facts(self, run: Run) -> Mapping[str, object]:
        return self.store.facts(run, "counts") if self._having("counts", [run]) else {}

    def _having(self, stage: str, runs: list[Run]) -> list[Run]:
        return [run for run in runs if stage in self.stored.get(run, ())]

    def _read(
        self, stage: str, runs: list[Run], totals_only: bool = False
    ) -> DataFrame:
        """Read a stage's rows, with a ``line_id`` to distinguish duplicates where they can occur."""
        stored_runs = self._having(stage, runs)
        external_runs = sorted(set(runs).difference(stored_runs))
        if external_runs and stage not in self.left_rows:
            raise FileNotFoundError(
                f"the stage {stage!r} is missing for {external_runs}"
            )
        if stage == "counts" and not external_runs:
            return self.store.read(stored_runs, stage)
        dfs = []
        if stored_runs:
            dfs.append(
                self.store.read(stored_runs, stage, "_metadata.row_index AS line_id")
            )
        if external_runs:
            external_rows = (
                self.left_totals
                if totals_only and self.left_totals
                else self.left_rows[stage]
            )
            dfs.append(select_runs(external_rows, external_runs).drop("run_number"))
        return reduce(DataFrame.unionByName, dfs)


def inspect_stage_lines(
    external_lines: Mapping[str, DataFrame],
) -> tuple[dict[Run, str], Counter]:
    """Return each run's last stage and each decade's maximum line count across stages.

    A run's last stage is the latest one with any lines, and applies to every language present in
    it. Decades are clamped to the supported range so that dirty data cannot add extra ones.
    """
    lang_sql = "if(well_formed, lang, NULL) AS lang"
    decade_sql = (
        f"least(greatest(decade, {FIRST_YEAR}), {LAST_YEAR}) DIV 10 * 10 AS decade"
    )
    dfs = []
    for stage, lines in external_lines.items():
        parsed = LAYOUTS[stage].parse_all(lines)
        stage_index_sql = f"{STAGES.index(stage)} AS place"
        dfs.append(parsed.selectExpr("run_id", lang_sql, stage_index_sql, decade_sql))
    if not dfs:
        return {}, Counter()
    lines = reduce(DataFrame.union, dfs)
    grouping_sets = [("run_id", "lang", "place"), ("place", "decade")]
    decade_sizes, run_stage_rows = Counter(), []
    for row in lines.groupingSets(grouping_sets, *lines.columns).count().collect():
        if row.decade is None:
            run_stage_rows.append(row)
        else:
            decade_sizes[row.decade] = max(decade_sizes[row.decade], row["count"])
    last_index_by_run = {
        row.run_id: row.place
        for row in sorted(run_stage_rows, key=lambda row: row.place)
    }
    last_stage_rows = (
        row
        for row in run_stage_rows
        if row.lang is not None and row.place == last_index_by_run[row.run_id]
    )
    return {
        Run(row.run_id, row.lang): STAGES[row.place] for row in last_stage_rows
    }, decade_sizes


def resume_runs(
    spark: SparkSession,
    base_path: str,
    external_lines: Mapping[str, DataFrame] | None = None,
    k: int = DEFAULT_TOP_K,
    external_totals: DataFrame | None = None,
) -> DataFrame:
    """Complete all runs under ``base_path`` and in ``external_lines`` (text lines by stage name).

    This is idempotent: only missing stages are written, and the external lines are never modified.
    A run that was started with a different ``k`` is rejected.

    Returns the top-k lists with each run's starting stage in ``resumed_from``.
    """
    external_lines = external_lines or {}
    store = RunStore(spark, base_path)
    last_external_stages, decade_sizes = inspect_stage_lines(external_lines)
    # Each join task writes one file per run and span; target about one slice of rows per file.
    files_per_span = int(spark.conf.get("spark.sql.shuffle.partitions")) * len(
        last_external_stages
    )
    spans = plan_spans(decade_sizes, files_per_span * rows_per_slice(spark))
    external_rows = {
        stage: LAYOUTS[stage].parse(lines) for stage, lines in external_lines.items()
    }
    completed = store.finished_stages()
    finisher = RunFinisher(
        store, completed, k, last_external_stages, external_rows, external_totals, spans
    )
    for run, stages in finisher.stored.items():
        if "top" not in stages:
            store.require_settings(run, {"k": k})
    resume_points = {
        run: finisher.last_stage(run) for run in finisher.stored
    } | last_external_stages
    finisher.finish()

    resume_points_df = create_literal_df(
        spark,
        [(*run, stage) for run, stage in resume_points.items()],
        "run_id string, lang string, resumed_from string",
    )
    ranked = store.read(sorted(resume_points), "top").join(
        resume_points_df, list(Run._fields)
    )
    return ranked.selectExpr(
        "run_id", "resumed_from", "lang", "decade", "rank", "w1", "w2", "llr"
    )


def resume_from_paths(
    spark: SparkSession,
    base_path: str,
    stage_paths: Mapping[str, str],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Validate and read the text stages at the given paths, then call :func:`resume_runs`."""
    lines = {
        stage: read_stage_lines(spark, path, LAYOUTS[stage])
        for stage, path in stage_paths.items()
    }
    totals = (
        read_decade_totals(spark, stage_paths["counts"])
        if "counts" in stage_paths
        else None
    )
    return resume_runs(spark, base_path, lines, k, totals)


@query
def resume_stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume runs interrupted at different stages from their intermediate text output."""
    corpus = Corpus(spark, data_dir)
    external_lines = {
        "counts": corpus.table("count_lines"),
        "join1": corpus.table("join1_lines"),
        "join2": corpus.table("join2_lines"),
        "scores": corpus.table("score_lines"),
    }
    return resume_runs(spark, new_output_path(spark, "runs"), external_lines)
