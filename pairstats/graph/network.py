"""Build the association network and assign numeric word ids for the graph algorithms."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import BY_LANG
from pairstats.operators.scoring import filter_significant_pairs
from pairstats.operators.skew import fits_broadcast, lookup_join
from pairstats.sources.scratch import materialize, new_output_path
from pairstats.sources.tables import write_and_read_table


def build_association_edges(pooled_scores: DataFrame) -> DataFrame:
    """Build one undirected edge per pair of distinct words that is significant in either order."""
    significant_pairs = filter_significant_pairs(pooled_scores).filter("w1 != w2")
    return aggregate(
        significant_pairs.selectExpr(
            "lang", "least(w1, w2) AS word_a", "greatest(w1, w2) AS word_b", "llr"
        ),
        ["lang", "word_a", "word_b"],
        "int(count(*)) AS strong_orders",
        "sum(llr) AS weight",
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, swapping ``a`` with ``b`` and ``*_a`` with ``*_b``."""
    opposite_endpoint = {"a": "b", "b": "a"}

    def swap_endpoint_sql(column: str) -> str:
        prefix, separator, suffix = column.rpartition("_")
        return f"{prefix}{separator}{opposite_endpoint.get(suffix, suffix)} AS {column}"

    forward = ", ".join(edges.columns)
    backward = ", ".join(map(swap_endpoint_sql, edges.columns))
    return edges.selectExpr(f"inline(array(struct({forward}), struct({backward})))")


@dataclass(frozen=True)
class WordGraph:
    """The association networks of all languages, as materialized tables keyed by numeric id.

    ``words`` has ``id``, ``lang``, ``word``, ``degree`` and ``strength`` (summed edge weight).
    Within a language ids follow word sort order, so breaking ties by id or by word is equivalent.
    ``edges`` has ``lang``, the ids ``a`` < ``b``, ``weight``, ``degree_a`` and ``degree_b``.
    ``is_small`` is true if ``words``, and hence any narrower per-word table, can be broadcast.
    """

    words: DataFrame
    edges: DataFrame
    is_small: bool

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "WordGraph":
        """Build a graph from the output of :func:`build_association_edges`, assigning word ids."""
        edges = materialize(edges.select("lang", "word_a", "word_b", "weight"))
        endpoints = edges.selectExpr(
            "lang", "explode(array(word_a, word_b)) AS word", "weight"
        )
        words = materialize(
            aggregate(
                endpoints,
                ["lang", "word"],
                "count(*) AS degree",
                "sum(weight) AS strength",
            )
            .repartitionByRange("lang", "word")
            .sortWithinPartitions("lang", "word")
            .selectExpr("monotonically_increasing_id() AS id", "*")
        )
        is_small = fits_broadcast(words)
        indexed_edges = edges
        for endpoint in "ab":
            word_ids = words.drop("strength").toDF(
                endpoint, "lang", f"word_{endpoint}", f"degree_{endpoint}"
            )
            indexed_edges = lookup_join(
                indexed_edges,
                word_ids,
                ["lang", f"word_{endpoint}"],
                "inner",
                is_small,
                edges,
            )
        return cls(words, materialize(indexed_edges.drop("word_a", "word_b")), is_small)

    @classmethod
    def of_corpus(cls, corpus: Corpus) -> "WordGraph":
        """Build the graph from the corpus's filtered yearly counts, pooled over all years."""
        return cls.from_edges(build_association_edges(corpus.pooled_scores()))

    def attach(
        self, df: DataFrame, join_key: str, values: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a narrow table keyed by word ``id`` to the edges in ``df`` on ``join_key``."""
        key_sizes = self.words.selectExpr(f"id AS {join_key}", "degree AS key_rows")
        lookup = values.withColumnRenamed("id", join_key)
        return lookup_join(
            df, lookup, [join_key], how, self.is_small, key_sizes=key_sizes
        )

    def attach_to_groups(
        self, df: DataFrame, join_key: str, values: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Like :meth:`attach`, but for group ids, where degree does not bound the rows per key."""
        return lookup_join(
            df, values.withColumnRenamed("id", join_key), [join_key], how, self.is_small
        )

    def name_groups(self, labels: DataFrame) -> DataFrame:
        """Given ``id`` and ``label`` per word, add the word and its group's first word and size."""
        groups = aggregate(labels, ["label"], "min(id) AS id", "count(*) AS group_size")
        named_groups = groups.join(
            self.words.selectExpr("id", "word AS group_name"), "id"
        ).drop("id")
        members = self.words.join(labels, "id")
        return lookup_join(
            members, named_groups, ["label"], is_small=self.is_small, stored=labels
        )


@query
def word_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the edge list of strongly associated words that the graph jobs use."""
    edges = build_association_edges(Corpus(spark, data_dir).pooled_scores())
    return write_and_read_table(edges, new_output_path(spark, "word-graph"), BY_LANG)
