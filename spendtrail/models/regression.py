"""Fit, save and load generalised linear models, which need only a few passes over the data."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail import storage
from spendtrail.workspace import checkpoint_dataframe

Model = GeneralizedLinearRegressionModel

_RIDGE_PENALTY = 1e-5
_PRIOR_WEIGHT = 1e-3


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the SQL expressions in `features` into a feature vector column."""
    return array_to_vector(
        F.expr(f"cast(array({', '.join(features)}) AS array<double>)")
    ).alias("features")


def fit_model(
    examples: DataFrame,
    family: str,
    features: Sequence[str],
    label: str,
    weight: str = "1",
) -> Model:
    """Regress the SQL expression `label` on `features`.

    Two low-weight pseudo-observations, labelled 0 and 1, act as a prior. They keep the fit well defined for a new
    shop that has no usable history yet, or only one label value.
    """
    observed = examples.select(
        feature_vector(features),
        F.expr(f"double({label}) AS label"),
        F.expr(f"double({weight}) AS weight"),
    )
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        feature_vector(["0"] * len(features)),
        F.col("id").cast("double"),
        F.lit(_PRIOR_WEIGHT),
    )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_RIDGE_PENALTY
    )
    return estimator.fit(checkpoint_dataframe(observed.union(prior)))


def with_prediction(df: DataFrame, model: Model, features: Sequence[str]) -> DataFrame:
    """Add a `prediction` column with the label's predicted mean."""
    return model.transform(df.select("*", feature_vector(features))).drop("features")


def save_model(model: Model, model_dir: str) -> Model:
    """Save `model` to `model_dir` and return it."""
    model.write().overwrite().save(f"{model_dir}/model")
    return model


def load_model(spark: SparkSession, model_dir: str) -> Model | None:
    """Load the model from `model_dir`, or return None if it is missing or only partially written."""
    return (
        Model.load(f"{model_dir}/model")
        if storage.exists(spark, f"{model_dir}/model/data/_SUCCESS")
        else None
    )
