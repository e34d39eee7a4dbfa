"""Train on earlier decades to forecast which significant pairs persist into the next decade."""

from pyspark.sql import DataFrame, SparkSession

from pairstats.catalog import query
from pairstats.corpus import Corpus
from pairstats.learning.classifier import Classifier
from pairstats.operators.counts import BY_DECADE, PAIR, count_pairs
from pairstats.operators.scoring import score_pairs, filter_significant_pairs
from pairstats.sources.scratch import materialize, new_output_path

SURVIVAL_FEATURES = (
    "ln(c12)",
    "ln(llr)",
    "ln(c12 / c1)",
    "ln(c12 / c2)",
    "ln(yearly_rows)",
    "last_year % 10 / 9",
    "late_count / c12",
    "log1p(count_before)",
    "log1p(decades_strong_before)",
    "int(strong_before)",
)


def build_survival_dataset(filtered_rows: DataFrame) -> DataFrame:
    """Materialize one row per significant pair and decade, with lag features and a label.

    To avoid target leakage, every column except the ``lasted`` label depends only on the row's own
    decade and earlier ones.
    """
    pairs = count_pairs(
        filtered_rows,
        BY_DECADE,
        "count(*) AS yearly_rows",
        "max(pub_year) AS last_year",
        "sum(if(pub_year % 10 >= 5, occurrences, 0)) AS late_count",
    )
    window = "OVER (PARTITION BY w1, w2, lang ORDER BY decade)"
    was_significant = f"lag(decade) {window} <=> decade - 10"
    return materialize(
        filter_significant_pairs(score_pairs(materialize(pairs), BY_DECADE)).selectExpr(
            "*",
            f"{was_significant} AS strong_before",
            f"if({was_significant}, lag(c12) {window}, 0) AS count_before",
            f"row_number() {window} - 1 AS decades_strong_before",
            f"lead(decade) {window} <=> decade + 10 AS lasted",
        )
    )


def forecast_survival(
    filtered_rows: DataFrame, path: str, decade: int = 1990
) -> DataFrame:
    """Predict the probability that each pair significant in ``decade`` remains so in the next.

    The model is trained on the transitions up to ``decade``. The next decade is used only for the
    evaluation report saved with the model.
    """
    examples = build_survival_dataset(
        filtered_rows.filter(f"pub_year < {decade + 20}")
    ).selectExpr("*", "bigint(lasted) AS positives", "bigint(NOT lasted) AS negatives")
    classifier = Classifier.fit(
        SURVIVAL_FEATURES, examples.filter(f"decade < {decade}")
    )
    test_examples = examples.filter(f"decade = {decade}")
    classifier.save(path, test_examples)
    return classifier.predict(test_examples).select("lang", *PAIR, "c12", "probability")


@query
def pair_survival_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast which significant pairs of the 1990s remain significant in the 2000s."""
    filtered_rows = Corpus(spark, data_dir).kept_rows()
    return forecast_survival(filtered_rows, new_output_path(spark, "survival-model"))
