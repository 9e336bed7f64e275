"""Fitted pipelines that carry their preprocessing: fills, categories and scaling are saved with the model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.base import Estimator
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fit_pipeline(train: DataFrame, numbers: list[str], categories: list[str], estimator: Estimator) -> PipelineModel:
    """Preprocess ``numbers`` and ``categories`` and fit ``estimator`` on the column features, all in one model.

    Nulls among the numbers take the training median and add a column that says
    so; numbers are then scaled to unit variance.  Nulls among the categories
    take the most frequent training value (ties: the smallest).  Each training
    value gets a 0/1 column, and a value unseen in training matches none of them.
    Columns without any value in ``train`` are left out.
    """
    row = train.agg(*[F.count(c).alias(f"n_{c}") for c in numbers], *[F.mode(c, True).alias(f"m_{c}") for c in categories]).first()
    numbers = [c for c in numbers if row[f"n_{c}"]]
    categories = [c for c in categories if row[f"m_{c}"] is not None]
    columns = [f"CAST({c} AS DOUBLE) AS _x_{c}, CAST({c} IS NULL AS DOUBLE) AS _null_{c}" for c in numbers]
    columns += [f"COALESCE({c}, {_literal(row[f'm_{c}'])}) AS _c_{c}" for c in categories]
    stages = [SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__"),
              Imputer(strategy="median", inputCols=[f"_x_{c}" for c in numbers], outputCols=[f"_f_{c}" for c in numbers])]
    if categories:
        # "keep" gives unseen values the last index, which dropLast encodes as zeros.
        stages += [StringIndexer(inputCols=[f"_c_{c}" for c in categories], outputCols=[f"_i_{c}" for c in categories], handleInvalid="keep"),
                   OneHotEncoder(inputCols=[f"_i_{c}" for c in categories], outputCols=[f"_h_{c}" for c in categories], dropLast=True)]
    stages += [VectorAssembler(inputCols=[f"_f_{c}" for c in numbers], outputCol="_numbers"),
               StandardScaler(inputCol="_numbers", outputCol="_scaled", withMean=True, withStd=True),
               VectorAssembler(inputCols=["_scaled", *[f"_null_{c}" for c in numbers], *[f"_h_{c}" for c in categories]], outputCol="features"),
               estimator]
    return Pipeline(stages=stages).fit(train)


def saved_model(model: PipelineModel, path: str) -> PipelineModel:
    """Write ``model`` to the new folder ``path`` and return it read back, as another job would load it."""
    model.save(path)
    return PipelineModel.load(path)
