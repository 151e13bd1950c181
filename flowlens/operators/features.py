"""Feature preparation with MLlib: label indexing, vector assembly and scaling.

The label indexer is fitted on its own and kept out of the scoring model, so a saved
model scores flows without a label column and never drops rows whose label it has not
seen (new attack types are still scored).  Feature statistics are fitted on training
rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.schema import FEATURES


def index_labels(train: DataFrame, label: str = "label", output: str = "label_index",
                 invalid: str = "skip") -> StringIndexerModel:
    """Number labels from 0 by falling frequency, ties alphabetically (code-point order)."""
    indexer = StringIndexer(inputCol=label, outputCol=output, stringOrderType="frequencyDesc", handleInvalid=invalid)
    return indexer.fit(train)


def feature_stages(features: Sequence[str] = FEATURES, center: bool = True,
                   raw: str = "raw_features", out: str = "features", invalid: str = "keep") -> list:
    """Assembler and scaler: (x - mean) / sd when centred, x / sd otherwise; sd is the
    sample standard deviation and a constant column scales to 0.

    ``invalid`` says what happens to rows with a null or NaN feature.  Cleaned inputs have
    none, so the default "keep" adds no row filter to the plan; "skip" leaves such rows out
    and "error" fails on them."""
    return [
        VectorAssembler(inputCols=list(features), outputCol=raw, handleInvalid=invalid),
        StandardScaler(inputCol=raw, outputCol=out, withMean=center, withStd=True),
    ]


def fit_features(train: DataFrame, features: Sequence[str] = FEATURES, center: bool = True,
                 invalid: str = "keep") -> PipelineModel:
    """Fit the assembler and scaler on training rows."""
    return Pipeline(stages=feature_stages(features, center, invalid=invalid)).fit(train)


def feature_pipeline(df: DataFrame, features: Sequence[str] = FEATURES, center: bool = True,
                     label: str = "label", invalid: str = "keep") -> tuple[StringIndexerModel, PipelineModel, DataFrame]:
    """Fit the label indexer, assembler and scaler on ``df`` and apply them (no classifier)."""
    indexer = index_labels(df, label)
    stages = fit_features(df, features, center, invalid)
    return indexer, stages, stages.transform(indexer.transform(df))


def features_array(col: str = "features") -> F.Column:
    """A vector column as ``array<double>``, for tables and SQL."""
    return vector_to_array(F.col(col), "float64")
