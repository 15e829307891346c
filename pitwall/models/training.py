"""Fit, save and load the Spark ML models used for predictions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from enum import Enum

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.parallelism import scans_sized_for
from pitwall.schemas import WEEKEND_KEY
from pitwall.sources.inputs import Inputs
from pitwall.sources.scratch import Scratch


class TargetType(Enum):
    """The type of target a model predicts. The value is the default prediction when there is no training data."""

    CHANCE = 0.5
    QUANTITY = 0.0


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression for a probability, or least squares for a zero-centred continuous target."""

    features: tuple[str, ...]
    target: str
    outcome: TargetType

    def fit(self, examples: DataFrame) -> PipelineModel:
        """Fit the model on the labelled examples."""
        labelled_df = examples.select(
            *self.features, F.col(self.target).cast("double").alias("label")
        ).dropna()
        if labelled_df.isEmpty():
            return PipelineModel(
                [
                    SQLTransformer(
                        statement=f"SELECT *, {self.outcome.value}D AS score FROM __THIS__"
                    )
                ]
            )
        if self.outcome is TargetType.CHANCE:
            estimator = LogisticRegression(
                probabilityCol="chances", regParam=1e-4, tol=1e-4
            )
        else:
            estimator = GeneralizedLinearRegression(
                predictionCol="score", regParam=1e-6
            )
        return Pipeline(
            stages=[
                VectorAssembler(inputCols=self.features, outputCol="features"),
                estimator,
            ]
        ).fit(labelled_df)

    def coefficients(self, examples: DataFrame) -> dict[str, float]:
        """Fit the model and return each feature's coefficient, or all zeros if there is no training data."""
        weights = getattr(
            self.fit(examples).stages[-1], "coefficients", [0.0] * len(self.features)
        )
        return {name: float(weight) for name, weight in zip(self.features, weights)}


@dataclass(frozen=True)
class Forecast:
    """A prediction task whose training and inference can run as separate jobs.

    ``cases`` builds one feature row per example, and ``answer`` converts scored examples to the output.
    By default, seasons before ``split`` are used for training and the rest for prediction.
    ``sized_by``, if set, returns the input table whose row count determines the number of scan tasks.
    """

    cases: Callable[[Inputs], DataFrame]
    model: LinearModel
    answer: Callable[[DataFrame], DataFrame]
    split: int
    sized_by: Callable[[Inputs], DataFrame] | None = None

    def sized_scans(self, inputs: Inputs) -> AbstractContextManager[None]:
        """Return a context manager that sets scan parallelism for jobs that compute the examples."""
        return (
            scans_sized_for(self.sized_by(inputs)) if self.sized_by else nullcontext()
        )

    def pin_cases(self, inputs: Inputs, scratch: Scratch) -> DataFrame:
        """Materialise the examples as a table in ``scratch`` and return it."""
        with self.sized_scans(inputs):
            return scratch.pin(self.cases(inputs))

    def train(
        self, examples: DataFrame, path: str, split_season: int | None = None
    ) -> None:
        """Fit on the seasons before the split and save the model to the new directory ``path``."""
        self.model.fit(
            examples.filter(F.col("season") < (split_season or self.split))
        ).save(path)

    def predict(
        self, examples: DataFrame, path: str, split_season: int | None = None
    ) -> DataFrame:
        """Predict the seasons from the split onwards using the model saved at ``path``."""
        holdout_df = examples.filter(F.col("season") >= (split_season or self.split))
        return self.answer(with_score(holdout_df, PipelineModel.load(path)))


def with_score(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a fitted model's ``score``. Probabilities are clamped above 0 so they can always be normalised."""
    scored = model.transform(examples)
    if "chances" not in scored.columns:
        return scored
    return scored.withColumn(
        "score", F.greatest(vector_to_array(F.col("chances"))[1], F.lit(1e-12))
    )


def normalise_score_by_weekend() -> Column:
    """Normalise ``score`` to sum to 1 within each round, for targets with exactly one positive per round."""
    return F.col("score") / F.sum("score").over(Window.partitionBy(*WEEKEND_KEY))


def with_features(examples: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add feature columns from named SQL expressions. Features are assumed zero-centred, so null and NaN become 0."""
    return examples.withColumns(
        {
            name: F.expr(f"coalesce(nanvl(CAST({expression} AS DOUBLE), 0), 0)")
            for name, expression in features.items()
        }
    )
