"""A next-word model with interpolated Kneser-Ney smoothing (Chen and Goodman 1999)."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.operators.columns import aggregate
from pairstats.operators.counts import (
    BY_DECADE,
    BY_LANG,
    PAIR,
    group_totals,
    select_kept_pairs,
)
from pairstats.operators.skew import join_summary, lookup_join, with_key_sums
from pairstats.plans.full_run import standard_settings, tally
from pairstats.sources.manifests import publishing, whole
from pairstats.sources.scratch import materialize, new_output_path
from pairstats.sources.tables import write_and_read_table

_WORD_TABLES = {"w1": "backoff", "w2": "continuation"}


@dataclass(frozen=True)
class NextWordModel:
    """A bigram model persisted as ``pairs``, ``backoff`` and ``continuation`` tables."""

    spark: SparkSession
    path: str

    @classmethod
    def fit(
        cls, pooled_counts: DataFrame, path: str, discount: float = 0.75
    ) -> "NextWordModel":
        """Fit one model per language on materialized pair counts and save them under ``path``."""
        stats = with_key_sums(
            pooled_counts, ["lang", "w1"], {"c1": "c12", "followers": "1"}
        )
        stats = with_key_sums(
            stats, ["lang", "w2"], {"leaders": "1"}, stored=pooled_counts
        )
        backoff = f"{discount}D * followers / c1"
        continuation = "leaders / pairs"
        pairs = join_summary(
            stats, group_totals(pooled_counts, BY_LANG), BY_LANG
        ).selectExpr(
            "lang",
            *PAIR,
            "c12",
            f"{backoff} AS backoff",
            f"{continuation} AS continuation",
            f"(c12 - {discount}D) / c1 + ({backoff}) * ({continuation}) AS probability",
        )
        with publishing(pooled_counts.sparkSession, path) as staging_path:
            pairs = write_and_read_table(pairs, f"{staging_path}/pairs")
            for word_col, value_col in _WORD_TABLES.items():
                words = aggregate(
                    pairs, ["lang", word_col], f"max({value_col}) AS {value_col}"
                )
                words.write.parquet(f"{staging_path}/{value_col}")
        return cls(pooled_counts.sparkSession, path)

    def seen_pairs(self) -> DataFrame:
        """Return the pairs seen in training, with their ``probability`` and its components."""
        return self._table("pairs")

    def score(self, pairs: DataFrame) -> DataFrame:
        """Return the probability that ``w2`` follows ``w1`` for each distinct pair, seen or unseen.

        An out-of-vocabulary (OOV) first word backs off entirely to the continuation probability.
        An OOV second word has probability 0.
        """
        keys = [*BY_LANG, *PAIR]
        return self._explained(pairs.select(*keys).distinct()).select(
            *keys, "probability"
        )

    def perplexity(
        self, pairs: DataFrame, group_cols: Sequence[str] = BY_DECADE
    ) -> DataFrame:
        """Compute the model's perplexity on the pair counts of another corpus, per group.

        Pairs with an out-of-vocabulary second word are counted but excluded from the perplexity.
        ``baseline_perplexity`` ignores the first word. Both are null if every pair is excluded.
        """
        in_vocab = "FILTER (WHERE continuation IS NOT NULL)"

        def perplexity_sql(prob_col: str) -> str:
            return (
                f"pow(2, -sum(c12 * log2({prob_col})) {in_vocab} / sum(c12) {in_vocab})"
            )

        return aggregate(
            self._explained(pairs),
            group_cols,
            "sum(c12) AS occurrences",
            "sum(if(seen IS NULL, 0, c12)) AS seen_occurrences",
            "sum(if(continuation IS NULL, c12, 0)) AS unknown_occurrences",
            f"{perplexity_sql('probability')} AS perplexity",
            f"{perplexity_sql('continuation')} AS baseline_perplexity",
        )

    def _explained(self, pairs: DataFrame) -> DataFrame:
        """Append ``probability`` and its components. Components missing from the model are null."""
        keys = [*BY_LANG, *PAIR]
        seen = self.seen_pairs().selectExpr(*keys, "probability AS seen")
        base = materialize(pairs.join(seen.hint("merge"), keys, "left"))
        joined = base
        for word_col, table in _WORD_TABLES.items():
            joined = lookup_join(
                joined, self._table(table), ["lang", word_col], "left", stored=base
            )
        unseen_sql = "ifnull(backoff, 1) * ifnull(continuation, 0)"
        return joined.selectExpr("*", f"ifnull(seen, {unseen_sql}) AS probability")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{whole(self.spark, self.path)}/{name}")


@query
def next_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothed next-word model per language and save it so unseen pairs can be scored too."""
    pooled_counts = Corpus(spark, data_dir).pooled_counts()
    return NextWordModel.fit(
        pooled_counts, new_output_path(spark, "next-word-model")
    ).seen_pairs()


@query
def corpus_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the perplexity of the feed's next-word model on each decade of the raw corpus."""
    corpus = Corpus(spark, data_dir)
    model = NextWordModel.fit(
        corpus.pooled_counts(), new_output_path(spark, "next-word-model")
    )
    return model.perplexity(select_kept_pairs(tally(spark, standard_settings(corpus))))
