"""Out-of-fold prediction with Spark's linear models."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, lit, pmod, when, xxhash64

from locusrank.plans.parallel import run_concurrently

FOLDS = range(5)

# Maps a held-out fold to its model's feature columns. Features may differ by fold to prevent label leakage.
Predictors = Callable[[int], Sequence[Column]]


def assign_fold(*keys: str) -> Column:
    """Assign each row a fold by hashing its key, so the assignment is stable across runs and partitionings."""
    return pmod(xxhash64(*keys), lit(len(FOLDS))).cast("int")


def predict_probability(df: DataFrame, label: str, predictors: Predictors) -> Column:
    """Fit a logistic regression per held-out ``fold`` of a materialized table and return out-of-fold probabilities."""
    margin = _predict_out_of_fold(
        df, label, predictors, LogisticRegression(regParam=0.01, tol=1e-4)
    )
    return 1 / (1 + exp(-margin))


def predict_value(df: DataFrame, label: str, predictors: Predictors) -> Column:
    """Return out-of-fold linear regression predictions. Rows with a null label are scored but not used for training."""
    return _predict_out_of_fold(
        df, label, predictors, LinearRegression(regParam=1e-4, solver="normal")
    )


def _predict_out_of_fold(
    df: DataFrame, label: str, predictors: Predictors, estimator: Estimator
) -> Column:
    labelled = df.filter(col(label).isNotNull())
    folds_with_labels = {
        fold for (fold,) in labelled.select("fold").distinct().collect()
    }

    def fit_fold(fold: int) -> Column:
        if not folds_with_labels - {fold}:
            return lit(0.0)
        columns = {
            f"x{index}": column.cast("double")
            for index, column in enumerate(predictors(fold))
        }
        training = labelled.filter(col("fold") != fold).withColumns(
            {**columns, "label": col(label).cast("double")}
        )
        model = estimator.copy().fit(
            VectorAssembler(inputCols=list(columns), outputCol="features").transform(
                training
            )
        )
        terms = (
            float(weight) * column
            for weight, column in zip(model.coefficients.toArray(), columns.values())
        )
        return sum(terms, lit(model.intercept))

    terms = run_concurrently(
        df.sparkSession, (partial(fit_fold, fold) for fold in FOLDS)
    )
    return coalesce(
        *(when(col("fold") == fold, term) for fold, term in zip(FOLDS, terms))
    )
