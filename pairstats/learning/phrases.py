"""Train a classifier on labeled word pairs to detect set phrases."""

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.learning.classifier import Classifier
from pairstats.operators.counts import BY_LANG, PAIR, count_pairs
from pairstats.operators.evaluation import count_labels
from pairstats.operators.scoring import with_totals
from pairstats.sources.scratch import materialize, new_output_path

_NPMI_SQL = "ifnull(try_divide(ln(c12 / c1 * n / c2), ln(n / c12)), 1)"

# Use proportions and ratios where possible, so one model generalizes across corpus sizes.
PHRASE_FEATURES = (
    "ln(c12)",
    "pow(ln(c12), 2) / 10",
    _NPMI_SQL,
    f"pow({_NPMI_SQL}, 2)",
    f"{_NPMI_SQL} * ln(c12)",
    "ln(c12 / c1)",
    "ln(c12 / c2)",
    "c12 / c1",
    "c12 / c2",
    "ln(yearly_rows)",
    "log1p(year_span)",
    "least(volumes / c12, 1)",
)


def compute_phrase_statistics(filtered_rows: DataFrame) -> DataFrame:
    """Materialize the inputs to the phrase features, with one row per language and pair."""
    pairs = count_pairs(
        filtered_rows,
        BY_LANG,
        "count(*) AS yearly_rows",
        "max(pub_year) - min(pub_year) AS year_span",
        "sum(double(greatest(volume_count, 0))) AS volumes",
    )
    return materialize(with_totals(materialize(pairs), BY_LANG))


def train_phrase_classifier(
    statistics: DataFrame, labels: DataFrame, path: str
) -> Classifier:
    """Fit on the training labels and save the model with its metrics on the held-out labels."""

    def build_examples(split_labels: DataFrame) -> DataFrame:
        return statistics.join(count_labels(split_labels), [*BY_LANG, *PAIR])

    classifier = Classifier.fit(
        PHRASE_FEATURES, build_examples(labels.filter("NOT held_out"))
    )
    classifier.save(path, build_examples(labels.filter("held_out")))
    return classifier


@query
def phrase_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each pair in the corpus is a set phrase."""
    corpus = Corpus(spark, data_dir)
    statistics = compute_phrase_statistics(corpus.kept_rows())
    path = new_output_path(spark, "phrase-model")
    classifier = train_phrase_classifier(statistics, corpus.table("pair_labels"), path)
    return classifier.predict(statistics).select("lang", *PAIR, "c12", "probability")
