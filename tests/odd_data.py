"""Edge-case rows for every table. All words and malformed records are synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pairstats.sources.tables import SCHEMAS, get_table_path

EDGE_CASE_WORDS = [
    ",",
    '"',
    "\\",
    "null",
    "NaN",
    "12.5",
    "Tea",
    "tea.",
    "café",
    "cafe\u0301",
    "cafe\U0001f600",
    "cafe\uff21",
    "ב\u05b8ית",
    "ביתa",
    "in\x00side",
    "in\x00sida",
    "no\u00a0break",
    "run" * 400,
    "run" * 400 + "s",
]

EDGE_CASE_VALUES = [
    None,
    "",
    " \t\x01",
    "a b",
    "a b\t1999",
    "a\t1999\t4",
    "1999 4 a b",
    "a b\t2100\t4",
    "\x00a\x1fb c\x0b1999\x0c+04\x1a",
    "a 9223372036854775808\t1999\t0\t-2\t6",
    "\U0001f600\x7f b\t01999\t4\n",
    "big pair\t1995\t6000000000",
    "big deal\t1995\t5000000000",
]

EDGE_CASE_COUNT_LINES = [
    "en\t1990\tC12\ta\tb\t5",
    "en\t1990\tC12\ta\tb\t6\t\t",
    "en\t1990\tC12\ta\tc\textra\t-2",
    "en\t1990\tC12\t\t7\t3",
    'en\t+1990\tC12\t"\t\\\t1',
    "en\t1990\tC12\ta\t4",
    "en\t1990\tc12\ta\tb\t4",
    "en\t1990\tC1\ta\t9",
    "en\t1990\tC1\ta\t12",
    "en\t1990\tC1\ta\t 13",
    "en\t1990\tC1\t\t3",
    'en\t1990\tC1\t"\t-1',
    "en\t1990\tC2\tb\t11",
    "en\t1990\tC2\t7",
    "en\t1990\tN\t0",
    "en\t1990\tN\tx\t40",
    "en\t2000\tN\t-4",
    "..\t1990\tC12\ta\tb\t1",
    "..\t1990\tC1\ta\t2",
    "..\t1990\tC2\tb\t2",
    "..\t1990\tN\t9",
    "rows\t7",
    "",
]

EDGE_CASE_JOINED_LINES = [
    "en\t1990\ta\tb\t5\t10\t10",
    "en\t1990\ta\tb\t5\t10\t10\tmore",
    "en\t1990\tc\tb\t-9000000000000000000\t9000000000000000000\t3",
    "en\t2000\ta\tb\t5\t10\t10",
    "en\t1990\ta\tb\t5\t10x\t10",
    "en\t1990\ta\tb\t5",
]

EDGE_CASE_SCORES = [
    "+3",
    "3.0000001",
    "-0",
    "0",
    "-2.5",
    "1.5E7",
    "NaN",
    "1e999",
    " 4",
    "4d",
    "4\tx",
]


def sample_zipf_word(rng: random.Random, vocab_size: int = 60) -> str:
    """Sample a word from a heavy-tailed vocabulary that includes all edge-case words."""
    words = [
        EDGE_CASE_WORDS[0],
        "tea",
        *EDGE_CASE_WORDS[1:],
        *(f"word{index}" for index in range(vocab_size)),
    ]
    return words[int(len(words) ** rng.random()) - 1]


def _generate_yearly_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for row_id in range(-200, 1300):
        w1, w2 = (
            rng.choice([None, "", "tea ", *[sample_zipf_word(rng)] * 99])
            for _ in range(2)
        )
        year = rng.choice([None, 1399, 1400, 2099, 2100, *range(1960, 2009)])
        count = rng.choice([None, 0, -3, 40, 90, *[1, 2, 3] * 8])
        volumes = rng.choice([None, -1, 1, 8])
        for batch in sorted(rng.sample(range(1, 13), rng.choice([1, 1, 1, 2]))):
            timestamp = rng.choice(
                [None, *(datetime(2024, 5, batch) - timedelta(n) for n in range(5))]
            )
            lang = rng.choice(["en", "xx", "xx"])
            row = (
                row_id * 10**9,
                lang,
                w1,
                w2,
                year,
                count,
                1,
                volumes,
                batch,
                timestamp,
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows.append((-1, "xx", "big", "pair", 1995, 6 * 10**9, 1, 1, 3, None))
    rows.append((-2, "xx", "big", "deal", 1995, 5 * 10**9, 1, 1, 3, None))
    rows.append((-3, "lone", "only", "pair", 1995, 7, 1, 1, 3, None))
    for index, (word_id, year) in enumerate(product(range(40), [1985, 1995] * 4), 1):
        pair = f"dense{word_id}", f"dense{rng.randrange(40)}"
        rows.append((10**8 + index, "dense", *pair, year, 2, 1, 1, 5, None))
    return [row for row in rows if row[0]]


def _generate_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    pairs = [f"{sample_zipf_word(rng)} {sample_zipf_word(rng)}" for _ in range(400)]
    values = [
        f"{pair}\t{rng.randint(1988, 1992)}\t{rng.randint(1, 3)}" for pair in pairs
    ]
    values += EDGE_CASE_VALUES
    keys = [None, "7", "1500", "x y", "k\x01"]
    texts = [None, "", "42", "one", "Ünï, ünï!\nÜNÏ ünï", " ".join(pairs)]
    run_ids = ("odd1", "odd 2/x", "odd3")

    def add_row_ids(rows: Iterable[tuple]) -> list[tuple]:
        return [(10**9 + index, *row) for index, row in enumerate(rows)]

    return {
        "ngram_records": add_row_ids(
            (lang, rng.choice(keys), value) for lang in ("en", "xx") for value in values
        ),
        "pair_years": _generate_yearly_rows(rng),
        "stopword_lines": add_row_ids(
            [("xx", " word1\x1a"), ("xx", "#tea"), ("xx", "null")]
        ),
        "custom_stopword_lines": add_row_ids(
            [("en", "tea"), ("en", "tea"), ("xx", ",")]
        ),
        "count_lines": add_row_ids(
            (run_id, line) for run_id in run_ids for line in EDGE_CASE_COUNT_LINES
        ),
        "join1_lines": add_row_ids(
            (run_ids[1], line) for line in EDGE_CASE_JOINED_LINES
        ),
        "join2_lines": add_row_ids(
            (run_ids[2], line) for line in EDGE_CASE_JOINED_LINES
        ),
        "score_lines": add_row_ids(
            [
                ("odd4", f"he\t1990\tw{n}\tx\t{score}\t")
                for n, score in enumerate(EDGE_CASE_SCORES)
            ]
            + [("odd5", "nothing to rank")]
        ),
        "pair_labels": add_row_ids(
            (
                "xx",
                sample_zipf_word(rng),
                sample_zipf_word(rng),
                rng.choice([None, True, False]),
                n % 4 == 0,
            )
            for n in range(200)
        ),
        "documents": add_row_ids(
            (text, lang) for text in texts for lang in ("xx", None)
        ),
        "periodical_pairs": add_row_ids(row[1:6] for row in _generate_yearly_rows(rng)),
    }


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> str:
    """Write each sample table with its edge-case rows in a second Parquet file."""
    for name, rows in _generate_edge_case_rows().items():
        columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
        sample_table = pq.read_table(get_table_path(sample_dir, name), columns=columns)
        table_dir = Path(get_table_path(str(output_dir), name))
        table_dir.mkdir()
        pq.write_table(sample_table, table_dir / "sample.parquet")
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], sample_table.schema
        )
        pq.write_table(edge_case_table, table_dir / "odd.parquet")
    return str(output_dir)


def generate_random_rows(seed: int, num_rows: int, vocabulary: int = 60) -> list[tuple]:
    """Generate valid (lang, w1, w2, year, occurrences) rows, plus duplicates and an isolated pair."""
    rng = random.Random(seed)
    rows = [
        (
            rng.choice(["en", "en", "he"]),
            sample_zipf_word(rng, vocabulary),
            sample_zipf_word(rng, vocabulary),
            rng.randint(1985, 2003),
            int(rng.paretovariate(1.2)),
        )
        for _ in range(num_rows)
    ]
    return [*rows, *rows[:20], ("en", "only", "pair", 1400, 3)]
