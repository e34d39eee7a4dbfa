"""Row numbering within arbitrarily large groups, in a deterministic pseudorandom order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, xxhash64

from pairstats.llm.documents import sanitized_text


def document_shuffle_key(seed: int = 0) -> Column:
    """Return the shuffle key ``lot``, a seeded hash of the document's id and text."""
    return xxhash64(lit(seed), "doc_id", sanitized_text()).alias("lot")


def with_shuffled_index(df: DataFrame, group_col: str) -> DataFrame:
    """Add ``number``, a contiguous zero-based row index within each group, ordered by ``lot``.

    The hash space is split into equal ranges so that even the largest group is spread across all
    tasks. A row's index is its position within its range plus the row count of the group's
    preceding ranges. The number of ranges does not affect the result.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.withColumn(
        "part", shiftright("lot", 64 - (4 * num_partitions).bit_length())
    )
    running_total = F.sum("count").over(Window.partitionBy(group_col).orderBy("part"))
    sizes = bucketed.groupBy(group_col, "part").count()
    offsets = sizes.select(
        group_col, "part", (running_total - col("count")).alias("ahead")
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, "part").orderBy("lot")
    )
    return (
        bucketed.withColumn("place", row_number)
        .join(offsets, [group_col, "part"])
        .selectExpr(*df.columns, "ahead + place - 1 AS number")
    )
