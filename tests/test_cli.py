"""Tests that each CLI command dispatches to its job with the correct arguments."""

import pytest

from pairstats.cli import main
from pairstats.plans.full_run import TOP_LIST_COLUMNS
from pairstats.plans.incremental import DeliveredCounts, PublishedLists
from pairstats.plans.run_store import RESULT_FILE
from pairstats.sources.reports import REPORT_NAME
from pairstats.sources.stage_files import DEFAULT_RUN_ID
from tests.brute_force import top_lists
from tests.support import (
    assert_same_rows,
    read_lines,
    read_report,
    write_lines,
    write_parquet,
)

ROWS = [
    ("en", "strong", "tea", 1995, 9),
    ("en", "weak", "ale", 1995, 4),
    ("en", "x", "y", 1995, 1),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temporary directory of small inputs."""
    rows = [*ROWS, ("en", "the", "tea", 1995, 50)]
    record_lines = [f"{w1} {w2}\t{year}\t{count}" for _, w1, w2, year, count in rows]
    write_lines(tmp_path / "records.txt", record_lines)
    write_lines(tmp_path / "stop.txt", ["the"])
    write_parquet(
        tmp_path / "ngram_records.parquet",
        "ngram_records",
        [(1, "en", "1", record_lines[0])],
    )
    yearly_rows = [(row_id, *row, 1, 1, 1, None) for row_id, row in enumerate(rows)]
    write_parquet(tmp_path / "inbox" / "1.parquet", "pair_years", yearly_rows)
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def read_top_list_words(output_dir):
    return [line.split("\t")[2] for line in read_lines(output_dir / "lang=en")]


def test_full_run_outputs_feed_individual_stages(run, tmp_path):
    count_args = "--input en=@records.txt --format text --stopwords en=@stop.txt"
    run(f"run {count_args} --languages en --run-id r --k 1 --output @base")
    assert (tmp_path / "base/en/r/result" / RESULT_FILE).read_text().count("\n") == 1
    run("top --pairs @base/en/r/scores --k 2 --output @top")
    assert read_top_list_words(tmp_path / "top" / "run_id=r") == ["strong", "weak"]
    run("merge --counts @base/*/*/counts --output @merged")
    assert "en\t1990\tN\t14" in read_lines(tmp_path / "merged")


def test_resume_and_import_from_text_stage_outputs(spark, run, tmp_path):
    count_args = "--input en=@records.txt --format text --stopwords en=@stop.txt"
    run(f"count {count_args} --language en --output @counts")
    run("join-first --counts @counts --output @join1")
    run("join-second --pairs @join1 --counts @counts --output @join2")
    run("score --pairs @join2 --counts @counts --output @scores")
    assert len(read_lines(tmp_path / "scores" / f"run_id={DEFAULT_RUN_ID}")) == len(
        ROWS
    )
    run("resume --left counts=@counts --left join2=@join2 --output @base")
    top_df = spark.read.parquet(str(tmp_path / "base" / "en" / DEFAULT_RUN_ID / "top"))
    assert_same_rows(top_df.select(*TOP_LIST_COLUMNS), top_lists(ROWS))
    run("import-counts --counts @counts --output @typed")
    assert read_report(tmp_path / "typed" / REPORT_NAME)["lines_read"] == 10


def test_merge_sums_text_counts_across_runs(run, tmp_path):
    write_lines(
        tmp_path / "monday" / "part-0", [f"en\t1990\tC12\ta\tb\t{n}" for n in (1, 2)]
    )
    write_lines(tmp_path / "tuesday" / "part-0", ["en\t1990\tC12\ta\tb\t5"])
    run("merge --counts @*day --output @merged")
    assert "en\t1990\tC12\ta\tb\t7" in read_lines(tmp_path / "merged")


def test_upsert_refresh_and_stream_commands(spark, run, tmp_path):
    delivery_args = "--delivery @inbox --batch 1 --stopwords en=@stop.txt"
    run(f"upsert {delivery_args} --output @counts")
    assert DeliveredCounts(spark, str(tmp_path / "counts")).table.read().count() == len(
        ROWS
    )
    run(f"refresh {delivery_args} --k 2 --output @lists")
    assert_same_rows(
        PublishedLists(spark, f"{tmp_path}/lists").lists.read(), top_lists(ROWS, 2)
    )
    known_args = "--known @ngram_records.parquet"
    run(
        f"stream new-pairs --inbox @inbox {known_args} --stopwords en=@stop.txt --output @new"
    )
    new_pairs_df = spark.read.parquet(f"{tmp_path}/new/new_pairs/*")
    assert_same_rows(new_pairs_df.select("w1"), [["weak"], ["x"]])


def test_ingest_and_named_queries(spark, run, tmp_path, capsys):
    run("ingest --input en=@records.txt --format text --language en --output @yearly")
    assert read_report(tmp_path / "yearly" / REPORT_NAME) == {
        "rows_read": 4,
        "rows_unparsed": 0,
    }
    run("query parse_records --data @ --output @parsed")
    assert spark.read.parquet(str(tmp_path / "parsed")).first().w1 == "strong"
    with pytest.raises(ValueError, match="unknown query"):
        run("query nothing --data @ --output @nothing")
    run("list")
    assert "top_pairs_full_run" in capsys.readouterr().out


def test_run_accepts_learned_stopword_file(run, tmp_path):
    write_lines(
        tmp_path / "more.txt",
        [f"the noun{n}\t1995\t1" for n in range(9)] + ["a b 1995 1"],
    )
    input_args = "--input en=@more.txt --format text"
    run(f"learn-stopwords {input_args} --language en --output @lists")
    run(
        f"run {input_args} --stopwords en=@lists/en.txt --languages en --run-id r --output @base"
    )
    assert (
        tmp_path / "base/en/r/result" / RESULT_FILE
    ).read_text() == "en\t1990\ta\tb\t0.0\n"
