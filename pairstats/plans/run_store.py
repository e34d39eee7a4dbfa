"""Storage for pipeline stage outputs, with one folder per stage: ``base/lang/run id/stage``."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pairstats.operators.bucketed_counts import BucketedCounts, make_count_buckets
from pairstats.operators.skew import BYTES_PER_FIELD, lookup_join
from pairstats.session import broadcast_bytes
from pairstats.sources.filesystem import FileSystem
from pairstats.sources.manifests import (
    MANIFEST_FILE,
    PublishedOutput,
    publish,
    set_aside,
)
from pairstats.sources.reports import REPORT_NAME, write_report
from pairstats.sources.stage_files import (
    COUNT_LINES,
    JOIN1_LINES,
    JOIN2_LINES,
    SCORE_LINES,
    write_result_files,
)
from pairstats.sources.stage_tables import (
    SPAN_COLUMN,
    DecadeRange,
    filter_decades,
    span_for_decade,
    list_stored_spans,
)
from pairstats.sources.tables import create_literal_df

# Stages in execution order. All are typed Parquet tables except the last, the published text file.
STAGES = ("counts", "join1", "join2", "scores", "top", "result")
LAYOUTS = {
    layout.stage: layout
    for layout in (COUNT_LINES, JOIN1_LINES, JOIN2_LINES, SCORE_LINES)
}
RESULT_FILE = "top_pairs.tsv"

_SCHEMAS = {
    stage: f"run_id string, {layout.schema}" for stage, layout in LAYOUTS.items()
}
_SCHEMAS["top"] = f"{_SCHEMAS['scores']}, rank int"
_SETTINGS_FILE = "_settings.json"
_EMPTY_NAME = "%"

# Each task writes one file per run in its partition. Above this many runs, it is worth
# repartitioning by run first to avoid small files.
_MAX_SMALL_RUN_COUNT = 4

# Aggregates a stage's written rows into one row of counters per run.
CountersFn = Callable[[DataFrame], DataFrame]


class Run(NamedTuple):
    """Identifies a single language within a pipeline run."""

    run_id: str
    lang: str


def escape_folder_name(value: str) -> str:
    """Escape a setting or data value so it is a single path segment under the base path."""
    name = quote(value, safe="")
    return name.replace(".", "%2E") if name in (".", "..") else name or _EMPTY_NAME


def _unescape_folder_name(name: str) -> str:
    return "" if name == _EMPTY_NAME else unquote(name)


def _run_partition_path(staging_path: str, run_number: int) -> str:
    return f"{staging_path}/run_number={run_number}"


def select_runs(df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Filter to the given runs and add each run's index in ``runs`` as ``run_number``."""
    run_lookup_df = create_literal_df(
        df.sparkSession,
        [(*run, run_number) for run_number, run in enumerate(runs)],
        "run_id string, lang string, run_number int",
    )
    size_bytes = sum(
        len(value.encode()) + BYTES_PER_FIELD for run in runs for value in run
    )
    return lookup_join(
        df,
        run_lookup_df,
        Run._fields,
        is_small=size_bytes <= broadcast_bytes(df.sparkSession),
    )


class RunStore:
    """Reads and writes a stage for multiple runs and languages in one Spark job."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._files = FileSystem(spark, base)
        self._verified: dict[str, PublishedOutput | None] = {}

    def folder(self, run: Run, stage: str) -> str:
        """Return the output path for a run's stage."""
        return f"{self.base}/{escape_folder_name(run.lang)}/{escape_folder_name(run.run_id)}/{stage}"

    def finished_stages(self, run_id: str | None = None) -> dict[Run, set[str]]:
        """Return the completed stages of each stored run, optionally filtered by ``run_id``."""
        run_pattern = "*" if run_id is None else escape_folder_name(run_id)
        stages_by_run: dict[Run, set[str]] = {}
        for manifest_path in self._files.glob(
            f"{self.base}/*/{run_pattern}/*/{MANIFEST_FILE}"
        ):
            *_, lang, run, stage, _ = manifest_path.split("/")
            if stage in STAGES:
                stages_by_run.setdefault(
                    Run(_unescape_folder_name(run), _unescape_folder_name(lang)), set()
                ).add(stage)
        return stages_by_run

    def output(self, run: Run, stage: str) -> PublishedOutput | None:
        """Return a stage's output, or None if it has no manifest. Raise if verification fails."""
        folder = self.folder(run, stage)
        if folder not in self._verified:
            if output := PublishedOutput.at(self._files, folder):
                output.require_whole()
            self._verified[folder] = output
        return self._verified[folder]

    def facts(self, run: Run, stage: str) -> Mapping[str, Any]:
        """Return the metadata recorded in a completed stage's manifest."""
        output = self.output(run, stage)
        return output.facts if output else {}

    def spans(self, runs: Sequence[Run], stage: str) -> list[int]:
        """Return the decade spans that partition a completed stage of the given runs."""
        return list_stored_spans(
            filter(None, (self.output(run, stage) for run in runs))
        )

    def read(
        self,
        runs: Sequence[Run],
        stage: str,
        *extra_exprs: str,
        decades: DecadeRange | None = None,
    ) -> DataFrame:
        """Read a completed table stage, with optional ``decades`` filter and SQL ``extra_exprs``.

        Partitions for other decades are pruned, as are other tags if the caller filters on ``tag``.
        """
        outputs = {self.folder(run, stage): self.output(run, stage) for run in runs}
        columns = [*StructType.fromDDL(_SCHEMAS[stage]).names, *extra_exprs]
        reader = self.spark.read.schema(_SCHEMAS[stage])
        if not runs:
            return create_literal_df(self.spark, [], _SCHEMAS[stage])
        if stage != "counts" and not decades:
            return reader.parquet(*outputs, recursiveFileLookup=True).selectExpr(
                *columns
            )
        # Spark's partition discovery supports only one root path per read.
        run_dfs = (
            filter_decades(reader.parquet(path), outputs[path], decades)
            for path in outputs
        )
        return reduce(DataFrame.union, (df.selectExpr(*columns) for df in run_dfs))

    def buckets(
        self, runs: Sequence[Run], tag: str
    ) -> AbstractContextManager[DataFrame]:
        """Expose one tag's counts as a bucketed table. All runs must have the same bucket count."""
        (num_buckets,) = {self.facts(run, "counts")["buckets"] for run in runs}
        files = [
            path
            for run in runs
            for path in self.output(run, "counts").files(f"tag={tag}")
        ]
        return make_count_buckets(num_buckets).table(self.spark, files)

    def require_settings(self, run: Run, settings: Mapping[str, object]) -> None:
        """Raise ``ValueError`` if ``settings`` differ from those the run was started with."""
        path = f"{self.folder(run, STAGES[0])}/{_SETTINGS_FILE}"
        stored = (
            json.loads(self._files.read_text(path))
            if self._files.exists(path)
            else settings
        )
        if changed := [
            name for name, value in settings.items() if stored.get(name) != value
        ]:
            raise ValueError(
                f"{run} was started with other settings: {', '.join(changed)}"
            )

    def write_counts(
        self,
        settings_by_run: Mapping[Run, Mapping[str, object]],
        counts: BucketedCounts,
        counters_fn: CountersFn,
    ) -> None:
        """Write each run's counts stage, publishing only after its settings and counters are saved.

        Each run's N rows go to one small file in the ``tag=N`` partition, which scoring reads.
        """
        runs = list(settings_by_run)
        partition_schema = f"run_number int, tag string, {SPAN_COLUMN} int"
        facts = {"buckets": counts.buckets.count, "has_slices": counts.has_slices}

        def with_partition_columns(
            df: DataFrame, spans: Sequence[int] = ()
        ) -> DataFrame:
            columns = [
                *df.drop("tag").columns,
                "run_number",
                "tag",
                span_for_decade(spans).alias(SPAN_COLUMN),
            ]
            return select_runs(df, runs).select(*columns)

        with self._publishing(runs, "counts", **facts) as staging_path:
            with counts.buckets.declared(
                self.spark, staging_path, partition_schema
            ) as table_name:
                # Sorted pairs compress better, both on disk and in the second join's shuffle.
                pairs_df = with_partition_columns(counts.pair_rows(), counts.spans)
                pairs_df.sortWithinPartitions("p1", "decade").write.insertInto(
                    table_name
                )
                totals_df = counts.total_rows(
                    self.spark.table(table_name).filter("tag = 'C12'")
                )
                with_partition_columns(totals_df, counts.spans).write.insertInto(
                    table_name
                )
            writer = (
                with_partition_columns(counts.decade_totals)
                .coalesce(1)
                .write.mode("append")
            )
            writer.partitionBy("run_number", "tag", SPAN_COLUMN).parquet(staging_path)
            self._write_reports(runs, "counts", staging_path, counters_fn)
            for run_number, settings in enumerate(settings_by_run.values()):
                self._files.write_text(
                    f"{_run_partition_path(staging_path, run_number)}/{_SETTINGS_FILE}",
                    json.dumps(settings),
                )

    def write(
        self,
        runs: Sequence[Run],
        stage: str,
        df: DataFrame,
        spans: Sequence[int] = (),
        counters_fn: CountersFn | None = None,
    ) -> None:
        """Write a downstream table stage, partitioned by ``spans`` if given, even for empty runs."""
        columns = StructType.fromDDL(_SCHEMAS[stage]).names
        with self._publishing(runs, stage) as staging_path:
            output_df = select_runs(df, runs).selectExpr("run_number", *columns)
            if spans:
                output_df = output_df.withColumn(SPAN_COLUMN, span_for_decade(spans))
            partition_by = output_df.drop(*columns).columns
            if len(runs) > _MAX_SMALL_RUN_COUNT:
                output_df = output_df.hint("rebalance", *partition_by)
            output_df.write.partitionBy(*partition_by).parquet(staging_path)
            if counters_fn:
                self._write_reports(runs, stage, staging_path, counters_fn)

    def _write_reports(
        self,
        runs: Sequence[Run],
        stage: str,
        staging_path: str,
        counters_fn: CountersFn,
    ) -> None:
        counters_df = counters_fn(
            self.spark.read.schema(_SCHEMAS[stage]).parquet(staging_path)
        )
        counter_names = counters_df.drop(*Run._fields).columns
        counters_by_run = {
            Run(row.run_id, row.lang): row for row in counters_df.collect()
        }
        for run_number, run in enumerate(runs):
            report = {
                name: counters_by_run[run][name] if run in counters_by_run else 0
                for name in counter_names
            }
            write_report(
                self.spark,
                f"{_run_partition_path(staging_path, run_number)}/{REPORT_NAME}",
                report,
            )

    def write_results(self, runs: Sequence[Run], ranked_df: DataFrame) -> None:
        """Write each run's top-k lists to a single sorted text file."""
        with self._publishing(runs, "result") as staging_path:
            write_result_files(
                select_runs(ranked_df, runs), ["run_number"], staging_path
            )
            for run_number in range(len(runs)):
                folder = _run_partition_path(staging_path, run_number)
                part_files = self._files.glob(f"{folder}/part-*")
                if len(part_files) == 1:
                    self._files.move(part_files[0], f"{folder}/{RESULT_FILE}")
                elif not part_files:
                    self._files.write_text(f"{folder}/{RESULT_FILE}", "")

    @contextmanager
    def _publishing(
        self, runs: Sequence[Run], stage: str, **facts: object
    ) -> Iterator[str]:
        """Yield a staging path, then publish each ``run_number`` partition to its run's folder.

        Partial output from an interrupted move is quarantined, not deleted.
        """
        for run in runs:
            self._files.require_absent(f"{self.folder(run, stage)}/{MANIFEST_FILE}")
        facts["content"] = LAYOUTS.get(stage, SCORE_LINES).stage
        with self._files.staging_folder(self.base) as staging_root:
            staging_path = self._files.qualified(f"{staging_root}/output")
            yield staging_path
            for run_number, run in enumerate(runs):
                set_aside(self._files, self.folder(run, stage))
                publish(
                    self._files,
                    _run_partition_path(staging_path, run_number),
                    self.folder(run, stage),
                    facts,
                )
