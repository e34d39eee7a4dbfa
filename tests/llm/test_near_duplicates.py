"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pairstats.llm.arrays import lengths_to_offsets
from pairstats.llm.chosen_paths import ChosenPaths
from pairstats.llm.cliques import Cliques
from pairstats.llm.components import connected_components
from pairstats.llm.near_duplicates import (
    drop_near_duplicates,
    link_near_duplicates,
    near_duplicate_classes,
)
from pairstats.llm.shingles import compute_minhash, intersection_sizes
from pairstats.llm.twins import TwinGroups
from pairstats.operators.columns import aggregate
from pairstats.sources.tables import create_literal_df
from tests.llm.support import (
    documents,
    generate_text,
    read_table_rows,
    create_documents_df,
    words,
)
from tests.support import assert_same_rows


def plain_shingles(text):
    tokens = (text or "").lower().split()
    return {
        tuple(tokens[pos : pos + 5])
        for pos in range(max(len(tokens) - 4, bool(tokens)))
    }


def reference_similarity_join(texts):
    """Return (doc_id, class_id, n_links) for each text by comparing all pairs."""
    shingle_sets = list(map(plain_shingles, texts))
    class_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        is_similar = overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )
        if is_similar or (texts[a] or "") == (texts[b] or ""):
            link_counts[a] += 1
            link_counts[b] += 1
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return list(zip(range(len(texts)), class_ids, link_counts))


def apply_random_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for pos in rng.sample(range(len(edited)), n_edits):
        edited[pos] = f"x{rng.randrange(1000)}"
    return " ".join(edited)


def assert_matches_reference(spark, texts, **options):
    linked_df = link_near_duplicates(documents(spark, texts), **options)
    assert_same_rows(
        linked_df.select("doc_id", "class_id", "n_links"),
        reference_similarity_join(texts),
    )


def test_intersection_sizes_count_distinct_shared_elements():
    rng = random.Random(1)
    multisets = [
        [int(rng.paretovariate(0.4)) % 9999 for _ in range(size)] for size in range(60)
    ]
    actual = intersection_sizes(
        np.array([e for multiset in multisets for e in multiset]),
        lengths_to_offsets(list(map(len, multisets))),
    )
    assert actual.tolist() == [
        [len(set(a) & set(b)) for b in multisets] for a in multisets
    ]


def test_minhash_collision_rate_and_independence_match_recall_assumptions():
    texts = [
        " ".join(f"w{n}-{pos}" for pos in range(size))
        for n in range(2000)
        for size in (54, 44)
    ]
    data = b"".join(compute_minhash(pa.array(texts), 5).field("tokens").to_pylist())
    signatures = np.frombuffer(data, "<u2").reshape(len(texts), -1)
    collision_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert collision_rates.mean() == pytest.approx(0.8, abs=0.004)
    assert collision_rates.std() == pytest.approx(
        (0.8 * 0.2 / signatures.shape[1]) ** 0.5, rel=0.06
    )


def test_uses_minimum_runs_to_reach_target_recall():
    loose = ChosenPaths(recall=0.9)
    strict = ChosenPaths()
    assert loose.runs < strict.runs
    assert (
        strict.recall_after(strict.runs - 1)
        < strict.recall
        <= strict.recall_after(strict.runs)
    )


def test_threshold_boundary_transitive_links_and_edge_cases(spark):
    rng = random.Random(2)
    texts = [
        None,
        "",
        " ",
        "two words",
        "Two\n WORDS",
        "two words more",
        "a a a a a",
        "a " * 50,
    ]
    for i in range(60):
        tokens = [f"w{i}-{pos}" for pos in range(54)]
        texts += [" ".join(tokens), " ".join(tokens[: 44 - i % 2])]
    chain_tokens = words(rng, 400)
    long_tokens = words(rng, 150_000)
    texts += [" ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 8)]
    assert_matches_reference(
        spark,
        [
            *texts,
            " ".join(long_tokens),
            apply_random_edits(rng, long_tokens, 500),
            " ".join(long_tokens[:100_000]),
        ],
    )


def test_splitting_and_tiling_large_groups_preserves_links(spark):
    rng = random.Random(3)
    original = words(rng, 120)
    passage = generate_text(rng, 70)
    texts = [apply_random_edits(rng, original, rng.randrange(4)) for _ in range(150)]
    texts += [f"{passage} {generate_text(rng, 45)}" for _ in range(150)]
    texts += [apply_random_edits(rng, text.split(), 1) for text in texts[-30:]]
    assert_matches_reference(spark, texts, paths=ChosenPaths(bucket_size=40))


def test_twin_groups_in_oversized_leaves_use_representatives_and_preserve_links(
    spark, monkeypatch
):
    representative_ratios = []
    original_stand_ins = TwinGroups.stand_ins

    def spy_stand_ins(twin_groups, members):
        representatives_df = original_stand_ins(twin_groups, members)
        representative_ratios.append(representatives_df.count() / members.count())
        return representatives_df

    monkeypatch.setattr(TwinGroups, "stand_ins", spy_stand_ins)
    rng = random.Random(5)
    template = words(rng, 100)
    suffixes = [
        " ".join(f"own{i}-{pos}" for pos in range(rng.choice([0, 1, 12, 13, 24, 25])))
        for i in range(400)
    ]
    texts = [
        f"{apply_random_edits(rng, template, int(rng.random() < 0.1))} {suffix}"
        for suffix in suffixes
    ]
    assert_matches_reference(
        spark, texts + texts[:20], paths=ChosenPaths(bucket_size=30)
    )
    assert 0 < representative_ratios[0] < 0.3


def test_twin_groups_in_two_oversized_leaves_are_not_double_counted(spark, monkeypatch):
    def build_nested_leaves(paths, sets):
        outer_df = sets.selectExpr("id", "weight", "1L AS name")
        members_df = outer_df.union(
            sets.filter("weight > 80").selectExpr("id", "weight", "2L")
        )
        leaf_expr = "struct(count(*) AS size, name, sum(weight) AS weight) AS leaf"
        return members_df.join(
            aggregate(members_df, ["name"], leaf_expr), "name"
        ).select("id", "leaf")

    monkeypatch.setattr(ChosenPaths, "leaves", build_nested_leaves)
    template = words(random.Random(7), 100)
    texts = [" ".join([*template, f"own{i}"]) for i in range(40)]
    texts += [" ".join([*template[:60], f"other{i}"]) for i in range(10)]
    assert_matches_reference(spark, texts + texts[:2], paths=ChosenPaths(bucket_size=5))


def test_cliques_in_oversized_leaves_preserve_internal_and_external_links(
    spark, monkeypatch
):
    clique_ratios = []
    original_marked_members = Cliques.marked_members

    def spy_marked_members(cliques):
        members_df = original_marked_members(cliques)
        ratios_df = aggregate(members_df, ["leaf.name"], "avg(int(in_clique)) AS share")
        clique_ratios.extend(sorted(row.share for row in ratios_df.collect()))
        return members_df

    monkeypatch.setattr(Cliques, "marked_members", spy_marked_members)
    rng = random.Random(6)
    clique_template = words(rng, 400)
    noisy_template = words(rng, 400)
    texts = [
        apply_random_edits(rng, clique_template, rng.randint(2, 4)) for _ in range(200)
    ]
    texts += [
        apply_random_edits(rng, noisy_template, rng.choice([0, 2, 3, 4, 4, 5, 8]))
        for _ in range(250)
    ]
    texts += [f"{texts[0]} own{i}" for i in range(5)]
    assert_matches_reference(
        spark, texts + texts[190:210], paths=ChosenPaths(bucket_size=25)
    )
    assert 0.5 < clique_ratios[-2] < clique_ratios[-1] == 1


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 400)]
    rows = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    ).collect()
    assert len(rows) == 361
    assert len({(row.id < 100, row.component) for row in rows}) == 2
    assert len({row.component for row in rows}) == 2


def test_deduplication_keeps_one_row_per_class(spark):
    rng = random.Random(4)
    first, second, third = (words(rng, 200) for _ in range(3))
    rows = [
        (5, " ".join(first)),
        (5, " ".join(first)),
        (9, apply_random_edits(rng, first, 1)),
    ]
    rows += [
        (None, apply_random_edits(rng, first, 1)),
        (None, " ".join(second)),
        (None, " ".join(second)),
    ]
    rows += [(5, " ".join(third)), (7, None), (8, "")]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, [(*row, None, None) for row in rows])
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[0], rows[4], rows[6], rows[7]]
    )


def test_query_matches_pairwise_reference(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(read_table_rows(sample_dir), key=lambda row: row["doc_id"])
    ]
    assert_same_rows(
        near_duplicate_classes(spark, sample_dir), reference_similarity_join(texts)
    )
