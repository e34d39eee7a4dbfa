"""Small synthetic inputs for the named queries, with hand-computed expected rows.

The only logic shared with the code under test is the scoring formula, in its pure Python version.
"""

from dataclasses import dataclass, field
from math import log, log2, sqrt
from string import ascii_lowercase

from tests.brute_force import g_squared as llr


@dataclass
class QueryExample:
    """A query's input ``tables`` and its ``expected`` rows after applying the ``where`` filter."""

    expected: list[tuple]
    tables: dict[str, list[tuple]] = field(default_factory=dict)
    where: str = "true"


def feed(*lines: str) -> dict[str, list[tuple]]:
    """Build English yearly counts from ``w1 w2 year count [volumes]`` lines, plus invalid rows."""
    rows = [
        (None, "a", 1990, 5),
        ("a", "", 1990, 5),
        ("a", "b", 1399, 5),
        ("a", "b", 1990, 0),
    ]
    rows += [("a", "b", None, 5), ("a", "b", 1990, None)]
    rows += [(w1, w2, *map(int, numbers)) for w1, w2, *numbers in map(str.split, lines)]
    table_rows = [
        (n, "en", *row[:4], 1, (*row, None)[4], 1, None) for n, row in enumerate(rows)
    ]
    return {"pair_years": table_rows}


def records(*values: str | None) -> dict[str, list[tuple]]:
    """Build raw English n-gram records with null keys."""
    return {
        "ngram_records": [
            (row_id, "en", None, value) for row_id, value in enumerate(values)
        ]
    }


def stopwords(*words: str, table: str = "stopword_lines") -> dict[str, list[tuple]]:
    """Build an English stopword table."""
    return {table: [(row_id, "en", word) for row_id, word in enumerate(words)]}


def stage(table: str, *lines: str) -> dict[str, list[tuple]]:
    """Build stage output for run ``r``, converting space-separated lines to tab-separated."""
    return {
        table: [
            (row_id, "r", line.replace(" ", "\t")) for row_id, line in enumerate(lines)
        ]
    }


def build_document_tables(*texts: str | None) -> dict[str, list[tuple]]:
    """Build documents with IDs from 1, plus a document 0 that makes ``za`` to ``zy`` stopwords."""
    stopword_text = " ".join(f"z{letter}" for letter in ascii_lowercase[:25] * 50)
    rows = [(doc_id, text, "en") for doc_id, text in enumerate([stopword_text, *texts])]
    return {"documents": [*rows, (99, "a b", None)]}


def english(*rows: tuple) -> list[tuple]:
    """Prepend the language code ``en`` to each row."""
    return [("en", *row) for row in rows]


# In this decade "a b" and "c d" are more frequent than chance, and "a d" and "c b" are rarer.
CONTINGENCY_ROWS = (
    "a b 1990 2",
    "a b 1999 1",
    "a d 1990 1",
    "c b 1990 1",
    "c d 1990 3",
)
CONTINGENCY_LLR = llr(3, 4, 4, 8)
SINGLE_PAIR_LLR = llr(1, 1, 1, 2)

# A triangle with a leaf node attached, an isolated self-loop, and a weakly associated pair.
GRAPH_ROWS = (
    "a b 1990 50",
    "b c 1980 50",
    "c a 1990 50",
    "c d 1990 50",
    "e e 1990 50",
    "a d 1990 1",
)

AUDIT_EXAMPLES = {
    "control_character_audit": QueryExample(
        [
            (1, "rec_key", 0, 127, 1, ""),
            (1, "rec_value", 2, 0, 2, " \U0001f600a\t\xa0"),
        ],
        {
            "ngram_records": [
                (1, "en", "\x7f", " \U0001f600\0a\t\x0b\xa0"),
                (2, "en", None, "\r\n"),
            ]
        },
    ),
    "repeated_record_audit": QueryExample(
        english(("a", "b", 1990, 3, 2, 12, 2, 10)),
        records(
            "a b 1990 5",
            "a  b\t1990\t5\t9",
            "a b 1990 2",
            "a b 1991 5",
            "A b 1990 5",
            None,
        ),
    ),
    "unmatched_pair_report": QueryExample(
        [
            ("join1", "r", "en", 1990, 4, 1, 1, 2),
            ("join2", "r", "en", 1990, 2, 1, 0, 1),
            ("llr", "r", "en", 1990, 1, 0, 1, 0),
            ("llr", "r", "en", 1980, 1, 1, 0, 0),
        ],
        stage(
            "count_lines",
            *(
                "en 1990 C12 a b 1",
                "en 1990 C12 a b 1",
                "en 1990 C12 c b 1",
                "en 1990 C12 d b 1",
            ),
            *("en 1990 C1 a 0", "en 1990 C1 c 5", "en 1990 C1 c -1", "en 1990 C1 d 2x"),
            *("en 1990 C2 b 4", "en 1990 N 0"),
        )
        | stage("join1_lines", "en 1990 a b 1 1", "en 1990 b a 1 1", "en 1990 a b 1")
        | stage("join2_lines", "en 1990 a b 1 1 1", "en 1980 a b 1 1 1"),
    ),
    "count_consistency_audit": QueryExample(
        [
            ("r", "en", 1980, 2, 2, 2, 2, 0, 0, 0, True),
            ("r", "en", 1990, 2, 2, 0, None, 1, 1, 1, False),
        ],
        stage(
            "count_lines",
            *("en 1980 C12 a a 2", "en 1980 C1 a 2", "en 1980 C2 a 2", "en 1980 N 2"),
            *(
                "en 1990 C12 a b 1",
                "en 1990 C12 a b 1",
                "en 1990 C1 a 2",
                "en 1990 C1 z 0",
            ),
        ),
    ),
    "stopword_impact": QueryExample(
        english(("the", 3, 7, 3, 0.7), ("of", 1, 4, 0, 0.4), ("unused", 0, 0, 0, 0.0)),
        feed("the the 1990 1", "a the 1990 2", "of the 1990 4", "The b 1990 3")
        | stopwords("the", "of", "unused", "# b"),
    ),
    "stopword_candidates": QueryExample(
        english((1, "a", 3, 1, 0.6, 2), (2, "B", 0, 1, 0.1, 1), (3, "b", 0, 1, 0.3, 2)),
        feed("a a 1990 1", "a b 1990 1", "a b 1980 2", "a B 1990 1"),
    ),
    "stopword_list_ranking_diff": QueryExample(
        english(
            (1990, "a", "b", 1, SINGLE_PAIR_LLR, None, None, "standard_only"),
            (1990, "c", "d", 2, SINGLE_PAIR_LLR, 1, llr(1, 1, 1, 4), "both"),
            (1990, "the", "e", None, None, 2, llr(3, 3, 3, 4), "custom_only"),
        ),
        records("a b 1990 1", "c d 1990 1", "the e 1990 3")
        | stopwords("the")
        | stopwords("b", table="custom_stopword_lines"),
    ),
    "script_mix_audit": QueryExample(
        english(
            (1990, "latin", 2, 3, 0.3, 2),
            (1990, "hebrew", 1, 1, 0.1, 1),
            (1990, "mixed", 1, 2, 0.2, 1),
            (1990, "none", 1, 4, 0.4, 1),
        ),
        feed("a , 1990 1", "a b 1990 2", "א , 1990 1", "ת z 1990 2", "é , 1990 4"),
    ),
    "corpus_profile": QueryExample(
        english(
            (1980, 7, 1, 1, 0, 0.0, None), (1990, 3, 2, 3, 1, log2(3) - 2 / 3, -1.0)
        ),
        feed("a a 1980 7", "a b 1990 1", "a b 1991 1", "b c 1990 1"),
    ),
}

TREND_EXAMPLES = {
    "pair_frequency_series": QueryExample(
        english(
            ("a", "b", 1990, 1, 1e6, 5e5),
            ("a", "b", 1993, 0, 0.0, 1.25e6 / 3),
            ("a", "b", 1994, 1, 2.5e5, 1.25e5),
            ("c", "d", 1993, 2, 1e6, 8.75e5),
            ("c", "d", 1994, 3, 7.5e5, 8.75e5),
        ),
        feed("a b 1990 1", "c d 1993 2", "a b 1994 1", "c d 1994 3"),
    ),
    "top_pair_rank_changes": QueryExample(
        english(
            (1990, "w000", "w000", 1, 1, "stayed"),
            (1990, "w099", "w099", None, 100, "left"),
            (1990, "w100", "w100", 2, 101, "entered"),
        ),
        feed(
            *(f"w{n:03} w{n:03} 1980 1" for n in range(102)),
            *("w000 w000 1990 1", "w100 w100 1990 1", "w000 w000 2010 1"),
        ),
        where="w1 NOT BETWEEN 'w001' AND 'w098'",
    ),
    "rising_and_falling_pairs": QueryExample(
        english(
            (1990, "rising", 1, "new", "b", 6, 0, llr(6, 8, 6, 12)),
            (1990, "falling", 1, "old", "b", 0, 3, llr(0, 8, 3, 12)),
        ),
        feed(
            "a b 1980 1", "old b 1980 3", "a b 1990 2", "new b 1990 6", "old b 2010 1"
        ),
    ),
    "pair_lifespans": QueryExample(
        english(
            ("a", "b", 1950, 1960, 20, 1950, 40 * log(2)),
            ("a", "b", 1980, 1980, 4, 1980, 16 * log(2)),
        ),
        feed(
            *(
                f"{pair} {year_count}"
                for pair in ("a b", "c d")
                for year_count in ("1950 10", "1960 10")
            ),
            *(
                f"{pair} {year_count}"
                for pair in ("a b", "c d")
                for year_count in ("1980 4", "1990 3")
            ),
        ),
        where="w1 = 'a'",
    ),
    "pair_trend_slopes": QueryExample(
        english(("a", "b", 5, 15, 2e5)),
        feed(
            *(f"a b {1990 + n} {n}" for n in range(1, 6)),
            *(f"c d {1990 + n} {5 - n}" for n in range(1, 5)),
            "e f 1990 5",
        ),
    ),
    "pair_burst_years": QueryExample(
        english(("a", "b", 1990, 20, 3, 5.0)),
        feed(
            *("a b 1979 9", "a b 1980 1", "a b 1985 1", "a b 1989 1", "c d 1985 12"),
            *("a b 1990 20", "a b 2000 500"),
        ),
    ),
    "pair_change_points": QueryExample(
        english(("a", "b", 1994, llr(4, 50, 34, 110), 4 / 50, 0.5)),
        feed(
            *(f"a b {1990 + n} {1 if n < 4 else 5}" for n in range(10)),
            *(f"c d{n} {1990 + n} {9 if n < 4 else 5}" for n in range(10)),
            *("e f 1991 10", "e f 2005 99"),
        ),
    ),
    "word_context_drift": QueryExample(
        english(("a", 1990, 1, 0.5), ("e", 1990, 0, 1.0)),
        feed(
            *("a b 1980 25", "a c 1980 25", "a b 1990 40", "a d 1990 40"),
            *(
                "e b 1980 50",
                "e c 1990 50",
                "e c 2010 50",
                "f b 1980 49",
                "f b 1990 99",
            ),
        ),
    ),
    "decade_divergence": QueryExample(
        english(
            (1900, 1980, 0, 0.0, 1.0),
            (1900, 1990, 0, 0.0, 1.0),
            (1980, 1990, 1, 1 / 3, 0.5),
        ),
        feed("b a 1900 1", "a b 1980 2", "a c 1980 2", "a b 1990 7", "a d 1990 7"),
    ),
    "corpus_keyness": QueryExample(
        english(
            (1990, "records", 1, "c", "d", 3, 0, llr(3, 4, 3, 12)),
            (1990, "feed", 1, "e", "f", 0, 6, llr(0, 4, 6, 12)),
        ),
        records("a b 1990 1", "c d 1990 3", "c d 1980 3")
        | feed("a b 1990 2", "e f 1990 6"),
    ),
}

WORD_EXAMPLES = {
    "word_marginals": QueryExample(
        english((1990, "a", 5, 2, 2, 1, 5), (1990, "b", 0, 3, 0, 1, 5)),
        feed("a a 1990 2", "a b 1990 1", "a b 1999 2", "the b 1990 9")
        | stopwords("the"),
    ),
    "word_partner_profiles": QueryExample(
        english(
            ("a", "right", 1, "b", 3, CONTINGENCY_LLR),
            ("b", "left", 1, "a", 3, CONTINGENCY_LLR),
            ("c", "right", 1, "d", 3, CONTINGENCY_LLR),
            ("d", "left", 1, "c", 3, CONTINGENCY_LLR),
        ),
        feed(*CONTINGENCY_ROWS),
    ),
    "word_order_preference": QueryExample(
        english(("a", "b", 4, 6, 0.4, 1)),
        feed(
            *("a b 1950 2", "a b 1960 1", "b a 1960 1", "a b 1980 1", "b a 1990 5"),
            *("a a 1990 1", "a c 1990 1"),
        ),
    ),
    "spelling_variants": QueryExample(
        english(
            ("cost", 1, "cast", 10),
            ("Cast", 1, "cast", 10),
            ("lost\U0001f600", 1, "lost", 10),
        ),
        feed(
            "cast lost 1990 10",
            "cost Cast 1990 1",
            "cat lost\U0001f600 1990 1",
            "last x 1990 2",
        ),
    ),
}

SCORE_EXAMPLES = {
    "association_measures": QueryExample(
        english(
            (1980, "a", "a", 4, 4.0, 0.0, 1.0, 0.0, 1.0, None),
            (
                1990,
                "a",
                "b",
                3,
                2.0,
                log2(1.5),
                log(1.5) / log(8 / 3),
                1 / sqrt(3),
                0.75,
                2.0,
            ),
            (1990, "a", "d", 1, 2.0, -1.0, -1 / 3, -1.0, 0.25, 2.0),
        ),
        feed(*CONTINGENCY_ROWS, "a a 1980 4"),
        where="w1 = 'a'",
    ),
    "attracted_and_repelled_pairs": QueryExample(
        english(
            (1990, "attracted", 1, "a", "b", 3, 1, 1, 3, CONTINGENCY_LLR),
            (1990, "attracted", 2, "c", "d", 3, 1, 1, 3, CONTINGENCY_LLR),
            (1990, "repelled", 1, "a", "d", 1, 3, 3, 1, CONTINGENCY_LLR),
            (1990, "repelled", 2, "c", "b", 1, 3, 3, 1, CONTINGENCY_LLR),
        ),
        feed(*CONTINGENCY_ROWS, "a b 1980 4", "a c 1980 1"),
    ),
    "top_pairs_by_period": QueryExample(
        english(
            ("year", 1999, 1, "c", "d", 1, 0.0),
            ("year", 2000, 1, "a", "b", 1, 0.0),
            ("century", 1900, 1, "c", "d", 1, 0.0),
            ("century", 2000, 1, "a", "b", 1, 0.0),
            ("all", 0, 1, "a", "b", 1, SINGLE_PAIR_LLR),
            ("all", 0, 2, "c", "d", 1, SINGLE_PAIR_LLR),
        ),
        feed("c d 1999 1", "a b 2000 1"),
    ),
    "sliding_window_top_pairs": QueryExample(
        english(
            *((decade, 1, "a", "b", 1, SINGLE_PAIR_LLR) for decade in (1960, 1970)),
            *((decade, 2, "c", "d", 1, SINGLE_PAIR_LLR) for decade in (1960, 1970)),
            (1990, 1, "a", "b", 5, 0.0),
        ),
        feed("a b 1960 1", "c d 1979 1", "a b 1990 5"),
    ),
    "well_attested_top_pairs": QueryExample(
        english((1990, 1, "a", "b", 3, 10, 3, llr(3, 3, 3, 9))),
        feed(
            *("a b 1990 1 10", "a b 1991 1 -4", "a b 1992 1"),
            *("c d 1990 1 3", "c d 1991 1 3", "c d 1992 1 3"),
            *("e f 1990 1 9", "e f 1990 1 9", "e f 1991 1 9"),
        ),
    ),
    "measure_rank_agreement": QueryExample(
        english(
            (1970, 3, 1.0, -1.0, -1.0),
            (1980, 1, None, None, None),
            (1990, 4, None, None, 1.0),
        ),
        feed(*CONTINGENCY_ROWS, "a b 1980 1", "a b 1970 2", "c d 1970 3", "e f 1970 4"),
    ),
    "measure_evaluation": QueryExample(
        english(("count", 2, 2, 0.75), ("llr", 2, 2, 0.5), ("pmi", 2, 2, 0.75)),
        feed(*CONTINGENCY_ROWS)
        | {
            "pair_labels": [
                (1, "en", "a", "b", True, False),
                (2, "en", "c", "d", True, True),
                (3, "en", "c", "d", False, False),
                (4, "en", "a", "d", False, False),
                (5, "en", "c", "b", None, False),
                (6, "en", "not", "there", True, False),
            ]
        },
    ),
}

DOCUMENT_EXAMPLES = {
    "document_top_pairs": QueryExample(
        english(
            (1, "a", "b", 3, 2, llr(3, 3, 3, 4)), (2, "b", "a", 1, 1, llr(1, 1, 1, 4))
        ),
        build_document_tables("A b, a1b", "a b za c", "", None),
    ),
    "document_window_pairs": QueryExample(
        english((1, "a", "b", 2, 2.5, 0.0)),
        build_document_tables("a b", "a za zb zc b", "a za zb zc zd b"),
    ),
    "top_pair_concordance": QueryExample(
        [
            (1, 7, "en", "a", "a", 1, "zb zc zd ze zf", "a"),
            (1, 8, "en", "a", "a", 1, "zc zd ze zf a", ""),
            (2, 1, "en", "a", "a", 1, "", ""),
        ],
        build_document_tables("za zb zc zd ze zf A a a.", "a a"),
    ),
    "document_phrase_marking": QueryExample(
        [
            (1, "en", 5, 2, "a_b c_d za"),
            (2, "en", 5, 1, "b_c d g h"),
            (3, "en", 0, 0, ""),
        ],
        build_document_tables(
            "A b, c d za", "b c d g h", "1 2", None, "a b c d za " * 9, "g h za " * 3
        ),
        where="doc_id BETWEEN 1 AND 4 OR doc_id = 99",
    ),
}

# In a three-node star graph, each iteration sets the hub's PageRank to 0.05 + 0.85 * (1 - previous).
_HUB_PAGERANK = 0.9 / 1.85 + (1 / 3 - 0.9 / 1.85) * 0.85**20
_SPOKE_LLR = llr(50, 50, 50, 100)

GRAPH_EXAMPLES = {
    "word_graph_edges": QueryExample(
        english(("a", "b", 2, 2 * llr(4, 4, 4, 13))),
        feed("a b 1980 4", "b a 1990 4", "e e 1990 4", "c d 1990 1"),
    ),
    "word_graph_centrality": QueryExample(
        english(
            ("a", 1, _SPOKE_LLR, (1 - _HUB_PAGERANK) / 2),
            ("b", 2, 2 * _SPOKE_LLR, _HUB_PAGERANK),
            ("c", 1, _SPOKE_LLR, (1 - _HUB_PAGERANK) / 2),
        ),
        feed("a b 1990 50", "b c 1990 50"),
    ),
    "word_graph_clustering": QueryExample(
        english(
            ("a", 2, 1, 1.0), ("b", 2, 1, 1.0), ("c", 3, 1, 1 / 3), ("d", 1, 0, None)
        ),
        feed(*GRAPH_ROWS),
    ),
}

EXAMPLES = (
    AUDIT_EXAMPLES
    | TREND_EXAMPLES
    | WORD_EXAMPLES
    | SCORE_EXAMPLES
    | DOCUMENT_EXAMPLES
    | GRAPH_EXAMPLES
)
