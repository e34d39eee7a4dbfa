"""Command-line interface with one subcommand per job, each a thin wrapper around the library."""

import argparse
import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pairstats.audits.outputs import audit_outputs
from pairstats.catalog import get_all_queries
from pairstats.learning.function_words import learn_stopword_files
from pairstats.operators.ranking import DEFAULT_TOP_K
from pairstats.operators.records import parse, valid_rows
from pairstats.operators.stopwords import Stopwords
from pairstats.plans.full_run import run_all_stages
from pairstats.plans.incremental import DeliveredCounts, PublishedLists
from pairstats.plans.ingest import ingest_records
from pairstats.plans.resume import resume_from_paths
from pairstats.plans.reuse_counts import import_counts, merge_runs
from pairstats.plans.run_store import LAYOUTS, RunStore
from pairstats.plans.settings import (
    CountSettings,
    RunSettings,
    clean_setting,
    new_run_id,
    select_languages,
)
from pairstats.plans.stage_jobs import (
    run_counts,
    run_join_first_word,
    run_join_second_word,
    run_scores,
    run_top_pairs,
)
from pairstats.plans.stored_runs import derive_run, rerank_run
from pairstats.plans.text_chain import run_text_stages
from pairstats.session import get_session
from pairstats.sources.manifests import FINISHED, IncompleteOutputError
from pairstats.sources.raw_records import (
    FILE_FORMATS,
    Source,
    read_records,
    read_stopword_lines,
)
from pairstats.sources.tables import read_table, write_table
from pairstats.streaming.counting import (
    DeduplicatedCountsJob,
    StreamingTopListsJob,
    RecordIngestionJob,
)
from pairstats.streaming.monitoring import (
    DailyIngestionMetricsJob,
    NewPairDetectionJob,
    SupportAlertJob,
)

STREAM_JOBS = {
    "records": RecordIngestionJob,
    "top-lists": StreamingTopListsJob,
    "deduplicate": DeduplicatedCountsJob,
    "daily": DailyIngestionMetricsJob,
    "new-pairs": NewPairDetectionJob,
    "alerts": SupportAlertJob,
}

_PER_LANGUAGE_KWARGS = {"action": "append", "metavar": "[LANG=]PATH"}

# Shared option definitions; each subcommand references the ones it needs by name.
_OPTIONS = {
    "--input": {
        **_PER_LANGUAGE_KWARGS,
        "required": True,
        "help": "record table, or files per language",
    },
    "--stopwords": {
        **_PER_LANGUAGE_KWARGS,
        "required": True,
        "help": "line table, or per language a file or one of Spark's lists, as in spark:english",
    },
    "--custom-stopwords": {
        **_PER_LANGUAGE_KWARGS,
        "help": "lists that replace the standard ones",
    },
    "--more-stopwords": {
        **_PER_LANGUAGE_KWARGS,
        "help": "lists that add to those of the stored run",
    },
    "--format": {
        "choices": FILE_FORMATS,
        "default": "sequence",
        "help": "of input files",
    },
    "--include-key": {"action": "store_true", "help": "parse record keys too"},
    "--languages": {"default": "", "help": "some of he,en; by default both"},
    "--language": {
        "action": "append",
        "required": True,
        "help": "any code; may be repeated",
    },
    "--run-id": {
        "help": "by default the start time; give an earlier one to go on with it"
    },
    "--runs": {"required": True, "help": "the output base of whole runs"},
    "--from-run": {"required": True, "help": "the id of a stored run"},
    "--measure": {
        "action": "append",
        "required": True,
        "help": "such as pmi; may be repeated",
    },
    "--min-count": {
        "type": int,
        "default": 1,
        "help": "the fewest occurrences of a listed pair",
    },
    "--counts": {"required": True, "help": "stored counts: a folder, pattern or table"},
    "--pairs": {"required": True, "help": "the output of the stage before"},
    "--left": {
        "action": "append",
        "metavar": "STAGE=PATH",
        "help": "lines of stopped runs",
    },
    "--delivery": {"required": True, "help": "Parquet files of yearly counts"},
    "--batch": {"type": int, "required": True, "help": "the number of the delivery"},
    "--inbox": {"required": True, "help": "the folder into which Parquet files arrive"},
    "--known": {
        "help": "for new-pairs: the table of raw records whose pairs are known"
    },
    "--interval": {
        "help": "such as '1 minute'; without it the job stops when it has caught up"
    },
    "--data": {"required": True, "help": "the folder with the input tables"},
    "--output": {"required": True},
    "--k": {
        "type": int,
        "default": DEFAULT_TOP_K,
        "help": "the length of each top list",
    },
    "--decades": {
        "type": int,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "by default all",
    },
    "--text-stages": {
        "action": "store_true",
        "help": "store the stages as tab-separated text",
    },
    "job": {"choices": STREAM_JOBS},
    "name": {"help": "see the command 'list'"},
}
_COUNT_OPTIONS = "--input --stopwords --custom-stopwords --format --include-key"

Arguments = argparse.Namespace


def _parse_source(values: list[str] | None) -> Source | None:
    """Parse option values into a single path, or a dict if they have the form ``name=path``."""
    if not values:
        return None
    matches = [re.fullmatch(r"([\w-]+)=(.*)", value) for value in values]
    if all(matches):
        return {match[1]: match[2] for match in matches}
    if len(values) > 1:
        raise ValueError(f"give one path, or NAME=PATH for each: {values}")
    return values[0]


def _build_count_settings(args: Arguments, languages: Sequence[str]) -> CountSettings:
    sources = map(_parse_source, (args.input, args.stopwords, args.custom_stopwords))
    return CountSettings(*sources, tuple(languages), args.format, args.include_key)


def _stopwords(spark: SparkSession, args: Arguments) -> Stopwords:
    return Stopwords.from_lines(
        read_stopword_lines(spark, _parse_source(args.stopwords))
    )


def _read_filtered_delivery(spark: SparkSession, args: Arguments) -> DataFrame:
    return _stopwords(spark, args).drop(
        valid_rows(read_table(spark, args.delivery, "pair_years"))
    )


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run all five stages, from raw records to top-k lists."""
    count_settings = _build_count_settings(args, select_languages(args.languages))
    run_kwargs = {} if args.run_id is None else {"run_id": args.run_id}
    settings = RunSettings(count_settings, args.output, k=args.k, **run_kwargs)
    print(f"run id: {settings.run_id}")
    (run_text_stages if args.text_stages else run_all_stages)(spark, settings)


def _derive(spark: SparkSession, args: Arguments) -> None:
    """Create a new run from the counts of an existing run under the same output path."""
    stopword_source = _parse_source(args.more_stopwords)
    run_id = args.run_id or new_run_id()
    extra_stopwords = (
        Stopwords.from_lines(read_stopword_lines(spark, stopword_source))
        if stopword_source
        else None
    )
    print(f"run id: {run_id}")
    derive_run(
        RunStore(spark, args.output),
        args.from_run,
        run_id,
        extra_stopwords,
        args.decades,
        args.k,
    )


def _rerank(spark: SparkSession, args: Arguments) -> None:
    """Rerank a stored run by other association measures and write the top-k lists."""
    options = (args.measure, args.min_count, args.decades, args.k)
    write_table(
        rerank_run(RunStore(spark, args.runs), args.from_run, *options), args.output
    )


def _count(spark: SparkSession, args: Arguments) -> None:
    """Stage 1: count raw records."""
    run_counts(spark, _build_count_settings(args, args.language), args.output)


def _join_first(spark: SparkSession, args: Arguments) -> None:
    """Stage 2: join pairs with their first-word totals."""
    run_join_first_word(spark, args.counts, args.output)


def _join_second(spark: SparkSession, args: Arguments) -> None:
    """Stage 3: join pairs with their second-word totals."""
    run_join_second_word(spark, args.pairs, args.counts, args.output)


def _score(spark: SparkSession, args: Arguments) -> None:
    """Stage 4: score the joined pairs."""
    run_scores(spark, args.pairs, args.counts, args.output)


def _top(spark: SparkSession, args: Arguments) -> None:
    """Stage 5: write the top-k lists."""
    run_top_pairs(spark, args.pairs, args.output, args.k, args.decades)


def _resume(spark: SparkSession, args: Arguments) -> None:
    """Resume interrupted runs found under the output path or supplied as text stage files."""
    paths = _parse_source(args.left) or {}
    if isinstance(paths, str) or not paths.keys() <= LAYOUTS.keys():
        raise ValueError(
            f"--left takes STAGE=PATH, with a stage out of {', '.join(LAYOUTS)}"
        )
    resume_from_paths(spark, args.output, paths, args.k)


def _verify(spark: SparkSession, args: Arguments) -> None:
    """Validate each output at or under a path against its manifest; fail if any is incomplete."""
    outputs = audit_outputs(spark, args.output).collect()
    for output in outputs:
        print(output.state, output.folder, *output.faults, sep="\t")
    if num_incomplete := sum(output.state != FINISHED for output in outputs):
        raise IncompleteOutputError(
            f"{num_incomplete} of {len(outputs)} outputs are not whole"
        )


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Sum the stored counts of multiple runs."""
    merge_runs(spark, args.counts, args.output)


def _import_counts(spark: SparkSession, args: Arguments) -> None:
    """Convert stored count lines into a typed table."""
    import_counts(spark, args.counts, args.output)


def _read_input_records(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_records(
        spark, _parse_source(args.input), args.language, args.format, args.include_key
    )


def _learn_stopword_lists(spark: SparkSession, args: Arguments) -> None:
    """Generate a stopword file for each language from its raw records."""
    learn_stopword_files(
        _read_input_records(spark, args), args.output, args.include_key
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Convert raw records into a typed table of yearly pair counts."""
    ingest_records(_read_input_records(spark, args), args.output, args.include_key)


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert one batch into a stored table of decade counts."""
    DeliveredCounts(spark, args.output).merge(
        args.batch, _read_filtered_delivery(spark, args)
    )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Incrementally refresh the published top-k lists with one batch."""
    PublishedLists(spark, args.output, args.k).refresh(
        args.batch, _read_filtered_delivery(spark, args)
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files arriving in a directory."""
    job_kwargs = {}
    if STREAM_JOBS[args.job] is NewPairDetectionJob:
        known_records = read_table(
            spark, clean_setting("known", args.known), "ngram_records"
        )
        job_kwargs["known"] = parse(known_records)
    job = STREAM_JOBS[args.job](
        spark, args.output, _stopwords(spark, args), **job_kwargs
    )
    job.start(args.inbox, args.interval).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a data directory and write its result."""
    queries = get_all_queries()
    if args.name not in queries:
        raise ValueError(f"unknown query {args.name!r}; see the command 'list'")
    write_table(queries[args.name](spark, args.data), args.output)


_COMMANDS = {
    "run": (_run, f"{_COUNT_OPTIONS} --languages --run-id --k --text-stages"),
    "count": (_count, f"{_COUNT_OPTIONS} --language"),
    "join-first": (_join_first, "--counts"),
    "join-second": (_join_second, "--pairs --counts"),
    "score": (_score, "--pairs --counts"),
    "top": (_top, "--pairs --k --decades"),
    "resume": (_resume, "--left --k"),
    "derive": (_derive, "--from-run --run-id --more-stopwords --decades --k"),
    "rerank": (_rerank, "--runs --from-run --measure --min-count --decades --k"),
    "verify": (_verify, ""),
    "merge": (_merge, "--counts"),
    "import-counts": (_import_counts, "--counts"),
    "ingest": (_ingest, "--input --language --format --include-key"),
    "learn-stopwords": (
        _learn_stopword_lists,
        "--input --language --format --include-key",
    ),
    "upsert": (_upsert, "--delivery --batch --stopwords"),
    "refresh": (_refresh, "--delivery --batch --stopwords --k"),
    "stream": (_stream, "job --inbox --stopwords --known --interval"),
    "query": (_query, "name --data"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the subcommand. Errors result in a non-zero exit status."""
    parser = argparse.ArgumentParser(
        prog="pairstats", description="Word-pair association mining."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in [*options.split(), "--output"]:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, function in get_all_queries().items():
            print(f"{name:30}{function.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    handler(get_session(f"pairstats {args.command}"), args)
