"""Gradient-boosted tree classifier trained on features from all symbols."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.models.holdout import repartition_deterministically, is_known_before
from tickflow.schemas import FEATURES
from tickflow.sources.workspace import materialize


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters and the start date of the holdout period."""

    held_out_from: str = "2024-01-01"
    trees: int = 12
    depth: int = 3
    step_size: float = 0.25
    seed: int = 7


def fit(df: DataFrame, settings: BoostingSettings) -> PipelineModel | None:
    """Train on rows before the holdout period. Return None unless both classes are present."""
    train_df = df.where(is_known_before(settings.held_out_from))
    num_rows, has_both_classes = train_df.agg(
        F.count("*"), F.min("label") < F.max("label")
    ).first()
    if not has_both_classes:
        return None
    classifier = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.step_size,
        seed=settings.seed,
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    input_df = repartition_deterministically(
        train_df, num_rows, ["bar_time", "symbol"]
    ).select("label", *FEATURES)
    return Pipeline(stages=[assembler, classifier]).fit(materialize(input_df))


def get_feature_names(model: PipelineModel) -> list[str]:
    """Return the model's input columns in feature index order."""
    return model.stages[0].getInputCols()


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add a `proba_up` column. Return an empty DataFrame if `model` is None."""
    if model is None:
        return df.limit(0).withColumn("proba_up", F.lit(None).cast("double"))
    proba_up = vector_to_array(F.col("probability"))[1].alias("proba_up")
    return model.transform(df).select(*df.columns, proba_up)
