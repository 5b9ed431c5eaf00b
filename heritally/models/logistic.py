"""Logistic regression helpers with defaults shared by the models in this package."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, exp, lit, zip_with

from heritally.session import cached


def fit_probability(
    labeled_df: DataFrame,
    label_col: str,
    weight_col: str | None = None,
    l2_penalty: float = 5.0,
) -> Column:
    """Fit a logistic regression that predicts the boolean ``label_col`` from the numeric ``features`` array.

    Returns a column expression that computes the predicted probability from a row's ``features``.
    ``l2_penalty`` acts as a fixed prior, so it regularizes small samples and has less effect on large
    ones. If either class is missing, falls back to a constant, Laplace-smoothed probability.
    Uses Newton's method, which needs only a few passes over the data.
    """
    train_df = _prepare_training_data(
        labeled_df.withColumn("features", array_to_vector("features")),
        label_col,
        weight_col,
    )
    with cached(train_df):
        total_weight, fallback = _total_weight_and_fallback(train_df)
        if fallback is not None:
            return lit(fallback)
        glr = GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            regParam=l2_penalty / total_weight,
            tol=0.01,
        )
        model = glr.fit(train_df)
    terms = zip_with(
        "features", lit(model.coefficients.toArray()), lambda value, coef: value * coef
    )
    margin = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + exp(-margin))


def score_sparse(
    df: DataFrame,
    labeled_df: DataFrame,
    label_col: str,
    weight_col: str | None = None,
    l2_penalty: float = 5.0,
) -> DataFrame:
    """Fit a logistic regression on ``labeled_df`` and add the predicted ``probability`` to ``df``.

    Like ``fit_probability``, but for sparse ``features`` vectors. Uses L-BFGS, whose cost per pass
    scales with the number of nonzero entries.
    """
    train_df = _prepare_training_data(labeled_df, label_col, weight_col)
    with cached(train_df):
        total_weight, fallback = _total_weight_and_fallback(train_df)
        if fallback is not None:
            return df.withColumn("probability", lit(fallback))
        lr = LogisticRegression(
            weightCol="weight",
            regParam=l2_penalty / total_weight,
            standardization=False,
            tol=1e-3,
        )
        model = lr.fit(train_df)
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def _prepare_training_data(
    labeled_df: DataFrame, label_col: str, weight_col: str | None
) -> DataFrame:
    weights = col(weight_col) if weight_col else lit(1)
    return labeled_df.select(
        "features",
        col(label_col).cast("double").alias("label"),
        weights.alias("weight"),
    )


def _total_weight_and_fallback(train_df: DataFrame) -> tuple[float, float | None]:
    """Return the total sample weight and a fallback probability, which is None if both classes are present."""
    total, positive = (
        train_df.agg(F.sum("weight"), F.sum(col("weight") * col("label")))
        .fillna(0)
        .first()
    )
    return total, (positive + 1) / (total + 2) if positive in (0, total) else None
