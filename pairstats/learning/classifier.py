"""Logistic regression on named feature columns, shared by the supervised jobs."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from pairstats.operators.evaluation import compute_roc_auc
from pairstats.sources.manifests import publishing
from pairstats.sources.reports import REPORT_NAME, write_report
from pairstats.sources.scratch import materialize
from pairstats.sources.tables import create_literal_df

# One positive and one negative pseudo-example with this weight are always added, so the model can
# be fitted on any input. With no other examples it predicts a probability of 0.5 for every row.
_PRIOR_WEIGHT = 0.01

MAX_PASSES = 15

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Classifier:
    """A fitted model and the SQL expressions that compute its features."""

    features: Sequence[str]
    model: GeneralizedLinearRegressionModel

    @classmethod
    def fit(
        cls, features: Sequence[str], train_df: DataFrame, reg_param: float = 0.001
    ) -> "Classifier":
        """Fit on aggregated rows that hold example counts in ``positives`` and ``negatives``.

        With so few features, iteratively reweighted least squares converges in a few iterations.
        """
        label_weight_expr = (
            "stack(2, 1D, double(positives), 0D, double(negatives)) AS (label, weight)"
        )
        examples = train_df.selectExpr(
            f"{_array_sql(features)} AS features", label_weight_expr
        )
        prior = create_literal_df(
            train_df.sparkSession,
            [([0.0] * len(features), label, _PRIOR_WEIGHT) for label in (0.0, 1.0)],
            "features array<double>, label double, weight double",
        )
        examples = materialize(examples.filter("weight > 0").union(prior))
        regression = GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            regParam=reg_param,
            tol=1e-3,
            maxIter=MAX_PASSES,
        )
        model = regression.fit(examples.withColumn("features", _to_vector("features")))
        if model.summary.numIterations >= MAX_PASSES:
            log.warning(
                "the fit used all its %d passes, and may not have settled", MAX_PASSES
            )
        return cls(features, model)

    @classmethod
    def load(cls, features: Sequence[str], path: str) -> "Classifier":
        """Load a model written by :meth:`save`."""
        return cls(features, GeneralizedLinearRegressionModel.load(path))

    def save(self, path: str, test_df: DataFrame) -> None:
        """Save the model with a report of its evaluation metrics on held-out data."""
        spark = test_df.sparkSession
        predictions = self.predict(test_df).selectExpr("*", "'test' AS sample")
        metrics = (
            compute_roc_auc(predictions, ["sample"], "probability")
            .drop("sample")
            .first()
        )
        with publishing(spark, path) as staging_path:
            self.model.save(staging_path)
            counters = metrics.asDict() if metrics else {"positives": 0, "negatives": 0}
            if self.model.hasSummary:
                counters |= {
                    "passes": self.model.summary.numIterations,
                    "max_passes": MAX_PASSES,
                }
            write_report(spark, f"{staging_path}/{REPORT_NAME}", counters)

    def predict(self, df: DataFrame) -> DataFrame:
        """Append the predicted ``probability`` of the positive class to each row."""
        features = _to_vector(_array_sql(self.features))
        predictions = self.model.transform(df.withColumn("features", features))
        return predictions.selectExpr(*df.columns, "prediction AS probability")


def _array_sql(features: Sequence[str]) -> str:
    return f"array({', '.join(f'double({feature})' for feature in features)})"


def _to_vector(array_expr: str) -> Column:
    return array_to_vector(expr(array_expr))
