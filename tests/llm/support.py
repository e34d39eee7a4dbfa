"""Helpers for building small document tables in tests. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pairstats.sources.tables import create_literal_df, get_table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po ve du".split(),
    "bb": "sch ung ber eit ach zen tür för gel ißt".split(),
    "cc": "ва ло ми не су та ри по ще ду".split(),
}


def words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    """Generate random words in one of three synthetic languages."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(words(rng, num_words, lang))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, lang, source)`` tuples."""
    return create_literal_df(
        spark, [(*row, row[1] and len(row[1]) or 0) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return create_documents_df(
        spark, [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by document ID."""
    rows = sorted(df.select("doc_id", column).collect(), key=lambda row: row.doc_id)
    return [value for _, value in rows]


def read_table_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a Parquet table from a data directory without using Spark."""
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def format_spans(spans: Iterable[Sequence]) -> str:
    """Format spans as comma-separated ``kind:start:end`` entries, matching the report output."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
