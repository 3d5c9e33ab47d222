"""Logistic regression trained with Spark ML and evaluated as a native column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfall.operators.lineage import save_with_metrics
from gridfall.storage import WorkFolder

# Jobs train on data before this cutoff, which is three weeks before the first season ends.
DEFAULT_CUTOFF = datetime(2024, 3, 4)

_MAX_LOG_ODDS = 12.0
# L2 penalty on the total (not mean) log loss, so its effect shrinks as the training set grows.
_PENALTY = 0.1


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label: str
    ) -> "LogisticModel":
        """Fit a boolean `label` by iteratively reweighted least squares, which needs few passes.

        If either class is missing, return an intercept-only model of the smoothed base rate.
        """
        train_df = examples.selectExpr(
            *(f"double({name}) AS {name}" for name in (*features, label))
        )
        count_exprs = {
            "hits": F.count_if(F.col(label) == 1),
            "misses": F.count_if(F.col(label) == 0),
        }
        with WorkFolder(examples.sparkSession, "training") as folder:
            train_df, counts = save_with_metrics(
                train_df, "examples", folder, **count_exprs
            )
            if not all(counts.values()):
                return cls(math.log((counts["hits"] + 1) / (counts["misses"] + 1)), {})
            regression = GeneralizedLinearRegression(
                family="binomial",
                labelCol=label,
                regParam=_PENALTY / sum(counts.values()),
                tol=1e-2,
            )
            assembler = VectorAssembler(inputCols=list(features), outputCol="features")
            model = regression.fit(assembler.transform(train_df))
        return cls(model.intercept, dict(zip(features, map(float, model.coefficients))))

    def log_odds(self) -> Column:
        terms = (
            F.col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Return the predicted probability, strictly between 0 and 1."""
        clipped = F.greatest(
            F.least(self.log_odds(), F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
        )
        return 1 / (1 + F.exp(-clipped))
