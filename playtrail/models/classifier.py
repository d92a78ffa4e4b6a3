"""Logistic regression classifier shared by all prediction jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, when

# Number of hash buckets for categorical features, which keeps the model size independent of the data.
HASHED_FEATURES = 2048

# L2 regularization acts as a Gaussian prior with this standard deviation on every coefficient. It shrinks
# the coefficients of rare categories toward 0, and weakens as the training set grows.
PRIOR_STDDEV = 0.2


@dataclass(frozen=True)
class TimeSplit:
    """Date-based split: "train" through ``train_until``, "test" through ``test_until``, and "new" after that."""

    train_until: date = date(2022, 4, 9)
    test_until: date = date(2022, 4, 23)

    def of(self, date_col: str) -> Column:
        column = col(date_col)
        return (
            when(column <= self.train_until, "train")
            .when(column <= self.test_until, "test")
            .otherwise("new")
        )


DEFAULT_SPLIT = TimeSplit()


@dataclass(frozen=True)
class Classifier:
    """Predicts the boolean column ``label`` from the nullable feature columns in ``numbers`` and ``categories``."""

    label: str
    numbers: Sequence[str]
    categories: Sequence[str]

    def fit(
        self, train_df: DataFrame, output: str = "score"
    ) -> Callable[[DataFrame], DataFrame]:
        """Fit on ``train_df`` and return a function that adds the predicted probability as column ``output``."""
        row_count, positive_count = train_df.agg(
            count("*"), count_if(self.label)
        ).first()
        if positive_count in (0, row_count):
            return lambda df: df.withColumn(
                output, lit((positive_count + 1) / (row_count + 2))
            )
        model = LogisticRegression(
            regParam=1 / (row_count * PRIOR_STDDEV**2),
            standardization=False,
            maxIter=60,
            tol=1e-5,
        ).fit(
            self._vectorised(train_df).select(
                "features", col(self.label).cast("double").alias("label")
            )
        )
        probability = vector_to_array(col("probability"))[1].alias(output)
        return lambda df: model.transform(self._vectorised(df)).select(
            *df.columns, probability
        )

    def _vectorised(self, df: DataFrame) -> DataFrame:
        numeric_exprs = {
            f"_{name}": expr(f"coalesce(double({name}), 0D)") for name in self.numbers
        }
        categorical_exprs = {
            f"_{name}": expr(f"coalesce(string({name}), '')")
            for name in self.categories
        }
        hasher = FeatureHasher(
            inputCols=list(categorical_exprs),
            outputCol="_hashed",
            numFeatures=HASHED_FEATURES,
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_exprs, "_hashed"], outputCol="features"
        )
        return assembler.transform(
            hasher.transform(df.withColumns({**numeric_exprs, **categorical_exprs}))
        )
