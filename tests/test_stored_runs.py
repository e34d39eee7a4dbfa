"""Test deriving from and reranking a stored run against a recount of the raw rows."""

import math
from collections import Counter
from pathlib import Path

import pytest

from pairstats.audits.outputs import reconcile_stages
from pairstats.cli import main
from pairstats.plans.full_run import TOP_LIST_COLUMNS, run_all_stages
from pairstats.plans.run_store import Run, RunStore
from pairstats.plans.settings import RunSettings
from pairstats.plans.stored_runs import derive_run, rerank_run
from pairstats.session import ROWS_PER_SLICE_KEY
from pairstats.sources.manifests import IncompleteOutputError
from pairstats.sources.reports import REPORT_NAME
from tests.brute_force import decade_counts, top_lists
from tests.small_corpus import FILTERED_ROWS, fail, write_corpus
from tests.support import (
    assert_same_rows,
    read_report,
    measure_input_rows,
    session_settings,
    measure_shuffle_rows,
    snapshot_mtimes,
    create_stopwords,
    write_lines,
)

RUNS = [Run("first", "en"), Run("first", "he")]
MOST_COMMON_WORD = Counter(row[1] for row in FILTERED_ROWS).most_common(1)[0][0]
ROWS_WITHOUT_MOST_COMMON_WORD = [
    row for row in FILTERED_ROWS if row[0] != "en" or MOST_COMMON_WORD not in row[1:3]
]

REFERENCE_MEASURES = {
    "dice": lambda c12, c1, c2, n: 2 * c12 / (c1 + c2),
    "pmi": lambda c12, c1, c2, n: math.log2(c12 * n / (c1 * c2)),
}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Store a run with slices small enough to produce multiple buckets, spans and sliced words."""
    run_dir = tmp_path_factory.mktemp("run")
    settings = RunSettings(write_corpus(run_dir), str(run_dir / "base"), "first")
    with session_settings(spark, {ROWS_PER_SLICE_KEY: 10}):
        run_all_stages(spark, settings)
    return RunStore(spark, settings.output_base)


def reference_top_lists(measure, min_count, k):
    for group, counts in decade_counts(FILTERED_ROWS).items():
        scores = {}
        for (w1, w2), c12 in counts.items():
            c1 = sum(count for pair, count in counts.items() if pair[0] == w1)
            c2 = sum(count for pair, count in counts.items() if pair[1] == w2)
            if c12 >= min_count:
                scores[w1, w2] = REFERENCE_MEASURES[measure](
                    c12, c1, c2, counts.total()
                )
        top_pairs = sorted((-round(score, 6), pair) for pair, score in scores.items())[
            :k
        ]
        for rank, (_, pair) in enumerate(top_pairs, 1):
            yield *group, measure, rank, *pair, counts[pair], scores[pair]


def compute_english_totals(rows):
    english_counts = [
        counts for (lang, _), counts in decade_counts(rows).items() if lang == "en"
    ]
    return sum(map(len, english_counts)), sum(map(Counter.total, english_counts))


def test_derived_run_resumes_after_failure_and_matches_recount(
    spark, store, tight_limits, monkeypatch
):
    mtimes_before = snapshot_mtimes(Path(store.base))
    extra_stopwords = create_stopwords(spark, en=[MOST_COMMON_WORD, "unseen"])
    with monkeypatch.context() as patch:
        patch.setattr(RunStore, "write", fail)
        with pytest.raises(RuntimeError, match="stopped"):
            derive_run(store, "first", "second", extra_stopwords)
    monkeypatch.setattr(RunStore, "write_counts", fail)
    with pytest.raises(ValueError, match="stopwords"):
        derive_run(store, "first", "second", create_stopwords(spark, en=["unseen"]))
    assert_same_rows(
        derive_run(store, "first", "second", extra_stopwords),
        top_lists(ROWS_WITHOUT_MOST_COMMON_WORD),
    )

    assert mtimes_before.items() <= snapshot_mtimes(Path(store.base)).items()
    audit_rows = reconcile_stages(store).filter("run_id = 'second'").collect()
    assert audit_rows and all(row.agrees for row in audit_rows)
    input_totals = compute_english_totals(FILTERED_ROWS)
    output_totals = compute_english_totals(ROWS_WITHOUT_MOST_COMMON_WORD)
    assert read_report(
        Path(store.folder(Run("second", "en"), "counts"), REPORT_NAME)
    ) == {
        "pairs_read": input_totals[0],
        "pairs_dropped": input_totals[0] - output_totals[0],
        "occurrences_read": input_totals[1],
        "occurrences_dropped": input_totals[1] - output_totals[1],
    }


def test_derive_command_filters_decades_and_handles_empty_language(store, tmp_path):
    stopwords_path = write_lines(tmp_path / "he.txt", {row[1] for row in FILTERED_ROWS})
    options = f"--from-run first --run-id third --more-stopwords he={stopwords_path} --decades 1990 2000"
    main(["derive", *options.split(), "--k", "3", "--output", store.base])
    top_df = store.read([Run("third", "en"), Run("third", "he")], "top").select(
        *TOP_LIST_COLUMNS
    )
    assert_same_rows(
        top_df,
        [e for e in top_lists(FILTERED_ROWS, 3) if e[0] == "en" and e[1] >= 1990],
    )


def test_rerank_by_other_measures_matches_reference(spark, store, tmp_path):
    options = "--from-run first --measure pmi --measure dice --measure pmi --min-count 2 --k 7"
    main(
        [
            "rerank",
            "--runs",
            store.base,
            *options.split(),
            "--output",
            f"{tmp_path}/lists",
        ]
    )
    expected = [
        entry
        for measure in REFERENCE_MEASURES
        for entry in reference_top_lists(measure, 2, 7)
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/lists"), expected)


def test_reranking_one_decade_reads_only_its_pairs_and_the_totals(spark, store):
    counts_by_decade = decade_counts(FILTERED_ROWS)
    num_pairs = sum(
        len(counts)
        for (_, decade), counts in counts_by_decade.items()
        if decade == 1990
    )
    ranked_df = rerank_run(store, "first", ["llr", "npmi"], decades=(1990, 1990), k=1)
    assert measure_input_rows(
        spark, ranked_df.filter("true").collect
    ) <= num_pairs + len(counts_by_decade)
    assert 0 < measure_shuffle_rows(spark, ranked_df.collect) < num_pairs / 2
    expected = [entry for entry in top_lists(FILTERED_ROWS, 1) if entry[1] == 1990]
    assert_same_rows(
        ranked_df.filter("measure = 'llr'").drop("measure", "c12"), expected
    )


def test_rerank_excludes_pairs_with_null_score(store):
    ranked_df = rerank_run(store, "first", ["chi_square", "dice"], decades=(1400, 1400))
    assert_same_rows(ranked_df, [("en", 1400, "dice", 1, "only", "pair", 3, 1.0)])


def test_incomplete_join_output_fails_rerank_but_derive_recomputes_it(
    spark, store, tmp_path
):
    store_copy = RunStore(spark, str(tmp_path))
    store_copy.write(RUNS, "counts", store.read(RUNS, "counts"))
    with pytest.raises(FileNotFoundError, match="join2"):
        rerank_run(store_copy, "first", ["dice"])
    store_copy.write(RUNS, "join2", store.read(RUNS, "join2"))
    next(Path(store_copy.folder(RUNS[0], "join2")).glob("part-*")).unlink()
    with pytest.raises(IncompleteOutputError, match="is missing"):
        rerank_run(store_copy, "first", ["dice"])
    assert_same_rows(
        derive_run(store_copy, "first", "mended"), top_lists(FILTERED_ROWS)
    )


def test_invalid_arguments_are_rejected_before_writing(store):
    mtimes_before = snapshot_mtimes(Path(store.base))
    with pytest.raises(FileNotFoundError, match="no run"):
        derive_run(store, "absent", "new")
    with pytest.raises(ValueError, match="another id"):
        derive_run(store, "first", "first")
    with pytest.raises(ValueError, match="at least 1"):
        derive_run(store, "first", "new", k=0)
    with pytest.raises(ValueError, match="t_score"):
        rerank_run(store, "first", ["unknown"])
    assert snapshot_mtimes(Path(store.base)) == mtimes_before
