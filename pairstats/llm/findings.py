"""Join findings on distinct texts back to the documents, avoiding a shuffle for most documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from pairstats.llm.documents import pack_row, text_key, unpack_rows
from pairstats.operators.screening import split_by_membership_filter
from pairstats.operators.skew import salted_join


def add_text_keys(docs: DataFrame) -> DataFrame:
    """Pack each document as ``row``, adding its text ``key`` and a ``lot`` to salt duplicates."""
    return docs.select(pack_row(docs), text_key(), xxhash64("doc_id").alias("lot"))


def split_by_findings(
    df: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that definitely have no findings, and the rest left-joined to ``findings``.

    ``findings`` is a materialized table with one row per ``key``, where ``copies`` is that key's row
    count in ``df``. The joined columns are null for false positives of the membership filter.
    """
    unmatched, candidates = split_by_membership_filter(df, findings, ["key"])
    key_sizes = findings.selectExpr("key", "copies AS key_rows")
    return unmatched, salted_join(candidates, findings, ["key"], "left", key_sizes)


def join_findings(
    docs: DataFrame, findings: DataFrame, **defaults: Column
) -> DataFrame:
    """Add the ``findings`` columns named in ``defaults``, filling nulls with the default values.

    See :func:`split_by_findings` for the requirements on ``findings``.
    """
    unmatched, joined = split_by_findings(add_text_keys(docs), findings)
    result = unpack_rows(
        unmatched.unionByName(joined, allowMissingColumns=True), *defaults
    )
    return result.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )
