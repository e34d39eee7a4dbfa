"""Overlapping topics from word pairs: a biterm topic model (Yan et al. 2013), fitted by EM.

Each occurrence of a pair is generated by one topic, which draws both words. The model is a table
with one row per word, holding its ``mass`` in each topic, so it is distributed like the pairs.
The pairs stay partitioned into tiles, and each iteration shuffles only the word vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.functions.association import round_score
from pairstats.functions.vectors import elementwise_sql, sum_terms_sql
from pairstats.operators.columns import aggregate
from pairstats.operators.convergence import Convergence
from pairstats.operators.counts import BY_DECADE, BY_LANG, PAIR, count_pairs
from pairstats.operators.ranking import top_k
from pairstats.operators.skew import fits_broadcast, join_summary, lookup_join
from pairstats.operators.tiles import SIDES, Sums, Tile, Tiles
from pairstats.sources.scratch import LoopCheckpoint, materialize, new_output_path

# Pseudocount added to every word in every topic, so no topic gives a pair zero probability.
_SMOOTHING = 0.001


def likelihood_convergence() -> Convergence:
    """Return a criterion that stops when two iterations gain under 0.2% in per-pair likelihood."""
    return Convergence("log_likelihood", 0.002, patience=2)


def _log_scale_tile(tile: Tile, _: pa.Table) -> Tile:
    return replace(tile, values=np.log1p(tile.values))


def _compute_tile_frequencies(tile: Tile, _: pa.Table) -> Iterator[Sums]:
    for words, indices in zip(tile.words, tile.places):
        yield Sums(words, np.bincount(indices, tile.values)[:, None])


def _compute_responsibilities(
    tile: Tile, given: pa.Table, topic_totals: np.ndarray
) -> Iterator[tuple[Tile, np.ndarray, np.ndarray]]:
    """Yield batches of pairs with their value-weighted topic responsibilities and probabilities."""
    w1_vectors, w2_vectors = (
        tile.vectors(side, given, len(topic_totals)) for side in SIDES
    )
    w2_vectors /= topic_totals
    for batch in tile.portions():
        scores = w1_vectors.take(batch.places[0], axis=0)
        scores *= w2_vectors.take(batch.places[1], axis=0)
        responsibilities = np.ascontiguousarray(scores.T)
        normalizer = responsibilities.sum(axis=0)
        responsibilities *= batch.values / normalizer
        yield batch, responsibilities, normalizer / topic_totals.sum()


def _update_topic_masses(
    totals: dict[str, np.ndarray], tile: Tile, given: pa.Table
) -> Iterator[Sums]:
    """Yield updated word masses, then the log-likelihood (label 0) and total weight (label 1)."""
    topic_totals = totals[tile.lang]
    log_likelihood = 0.0
    masses = [np.zeros((len(topic_totals), len(words))) for words in tile.words]
    for batch, responsibilities, probability in _compute_responsibilities(
        tile, given, topic_totals
    ):
        log_likelihood += (batch.values * np.log(probability)).sum()
        for side_masses, indices in zip(masses, batch.places):
            for mass, responsibility in zip(side_masses, responsibilities):
                np.add.at(mass, indices, responsibility)
    yield from (Sums(words, mass.T) for words, mass in zip(tile.words, masses))
    yield Sums(
        None,
        np.outer([log_likelihood, tile.values.sum()], np.ones(len(topic_totals))),
        np.arange(2),
    )


def _compute_expected_counts(
    totals: dict[str, np.ndarray], tile: Tile, given: pa.Table
) -> Iterator[Sums]:
    """Yield expected counts per label and topic, skipping pairs with an out-of-vocabulary word."""
    if not len(given):
        return
    w1_in_vocab, w2_in_vocab = (
        np.asarray(pc.is_in(words, given["word"])) for words in tile.words
    )
    vocab_tile = tile.only(w1_in_vocab[tile.places[0]] & w2_in_vocab[tile.places[1]])
    for batch, responsibilities, _ in _compute_responsibilities(
        vocab_tile, given, totals[tile.lang]
    ):
        labels = np.unique(batch.labels)
        sums = [
            np.bincount(batch.labels, weights)[labels] for weights in responsibilities
        ]
        yield Sums(None, np.column_stack(sums), labels)


def _sum_topic_masses(words: DataFrame, topics: int) -> dict[str, np.ndarray]:
    """Collect the total mass of each topic, keyed by language."""
    totals = aggregate(words, BY_LANG, elementwise_sql("sum(vector[{i}])", topics))
    return {lang: np.array(total) for lang, total in totals.collect()}


@dataclass(frozen=True)
class TopicModel:
    """Per-language topics. ``words`` is a materialized table of ``lang``, ``word`` and ``mass``."""

    words: DataFrame
    topics: int
    is_small: bool

    @classmethod
    def fit(
        cls,
        pair_counts: DataFrame,
        topics: int = 8,
        progress: Convergence | None = None,
    ) -> Self:
        """Fit the model on materialized pair counts, summing multiple rows for the same pair.

        The sums are log-scaled so that no single pair dominates a topic.
        """
        progress = progress or likelihood_convergence()
        checkpoint = LoopCheckpoint()

        def smooth_masses(sums: DataFrame, mass_sql: str) -> DataFrame:
            vector_sql = (
                f"{elementwise_sql(f'{mass_sql} + {_SMOOTHING}D', topics)} AS vector"
            )
            return sums.filter("word IS NOT NULL").selectExpr(
                "lang", "word", vector_sql, "tiles"
            )

        with Tiles.of(pair_counts, "double(c12)") as counts, counts.changed(
            _log_scale_tile, None
        ) as tiles:
            init_sql = "vector[0] * pow(pmod(xxhash64(word, {i}), 1000) / 1000, 4)"
            words = smooth_masses(
                checkpoint.update(tiles.sums(_compute_tile_frequencies, None, 1)),
                init_sql,
            )
            totals = _sum_topic_masses(words, topics)
            total_sql = f"sum(if(word IS NULL, 0, vector[{{i}}] + {_SMOOTHING}D))"
            loglik_sql, weight_sql = (
                f"sum(if(word IS NULL AND label = {n}, vector[0], 0))" for n in (0, 1)
            )
            agg_exprs = (
                f"{elementwise_sql(total_sql, topics)} AS total",
                f"{loglik_sql} / {weight_sql} AS fit",
            )
            while True:
                sums = checkpoint.update(
                    tiles.sums(partial(_update_topic_masses, totals), words, topics)
                )
                words = smooth_masses(sums, "vector[{i}]")
                lang_stats = aggregate(sums, BY_LANG, *agg_exprs).collect()
                totals = {row.lang: np.array(row.total) for row in lang_stats}
                if progress.has_settled({row.lang: row.fit for row in lang_stats}):
                    words = words.selectExpr("lang", "word", "vector AS mass")
                    return cls(words, topics, fits_broadcast(words))

    def assign(self, pairs: DataFrame) -> DataFrame:
        """Return the in-vocabulary pairs with ``probability`` and topic ``shares`` appended."""
        totals = aggregate(
            self.words, BY_LANG, f"{self._each('sum(mass[{i}])')} AS total"
        )
        joined = pairs
        for word_col in PAIR:
            masses = self.words.toDF("lang", word_col, f"{word_col}_mass")
            joined = lookup_join(
                joined, masses, ["lang", word_col], is_small=self.is_small, stored=pairs
            )
        score_sql = "w1_mass[{i}] * w2_mass[{i}] / total[{i}]"
        probability_sql = (
            f"all_odds / {sum_terms_sql('total[{i}]', self.topics)} AS probability"
        )
        shares_sql = f"{self._each(score_sql + ' / all_odds')} AS shares"
        return (
            join_summary(joined, totals, BY_LANG)
            .selectExpr("*", f"{sum_terms_sql(score_sql, self.topics)} AS all_odds")
            .selectExpr(*pairs.columns, probability_sql, shares_sql)
        )

    def describe(self, num_words: int = 10) -> DataFrame:
        """Return each topic's ``top_words`` in descending order of probability."""
        masses = self.words.selectExpr(
            "lang", "word", "posexplode(mass) AS (topic, own)"
        )
        ranked = top_k(
            masses, ["lang", "topic"], [round_score("own").desc(), "word"], num_words
        )
        top_words_sql = "sort_array(collect_list(struct(rank, word))).word AS top_words"
        return aggregate(ranked, ["lang", "topic"], top_words_sql)

    def weights_by_decade(self, pairs: DataFrame) -> DataFrame:
        """Return each topic's weight per decade and its top words, given materialized counts."""
        words = self.words.withColumnRenamed("mass", "vector")
        count_fn = partial(
            _compute_expected_counts, _sum_topic_masses(words, self.topics)
        )
        with Tiles.of(pairs, "double(c12)", "decade") as tiles:
            counts = materialize(tiles.sums(count_fn, words, self.topics))
        weights_sql = self._each(
            f"vector[{{i}}] / {sum_terms_sql('vector[{i}]', self.topics)}"
        )
        decades = counts.selectExpr(
            "lang", "bigint(label) AS decade", f"{weights_sql} AS weights"
        )
        return (
            decades.selectExpr(*BY_DECADE, "posexplode(weights) AS (topic, weight)")
            .join(self.describe(), ["lang", "topic"])
            .select("lang", "topic", "decade", "weight", "top_words")
        )

    def _each(self, element_sql: str) -> str:
        return elementwise_sql(element_sql, self.topics)


@query
def period_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight topics per language on the periodicals and return their weights by decade."""
    pairs = materialize(
        count_pairs(Corpus(spark, data_dir).kept_periodicals(), BY_DECADE)
    )
    progress = likelihood_convergence()
    model = TopicModel.fit(pairs, progress=progress)
    progress.report(spark, new_output_path(spark, "topics"))
    return model.weights_by_decade(pairs)
