"""Linear regression with an intercept fitted by full-batch gradient descent, as ``pyspark.ml`` stages.

``GradientDescentRegression`` is an Estimator with ``featuresCol`` (vectors as
``VectorAssembler`` makes them, or arrays of numbers), ``labelCol``,
``predictionCol``, ``maxIter`` (default 1000) and ``stepSize`` (default 0.1),
started from zero weights. The number of features is taken from the data unless
``numFeatures`` is set. With ``standardization`` the steps are taken on features
with mean 0 and standard deviation 1; the model holds the weights for features
as they come. Rows whose features are NULL, of the wrong length or non-finite,
or whose label is missing, are skipped when fitting and scored NULL. The model
adds a plain double prediction ``w . x + bias``.

Both stages save and load: parameters as JSON metadata, the model's weights
and bias as one Parquet row under ``data``.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol, HasStandardization, HasStepSize
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import as_array, dot, dot_literal, is_ml_vector
from quarry.operators import gradient as G
from quarry.operators.vectors import common_dimension

#: Up to this many weights, a score is written out as plain arithmetic.
UNROLLED = 64


class _GDParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasStepSize, HasStandardization):
    numFeatures = Param(Params._dummy(), "numFeatures", "number of features; the most frequent one of the data if not set",
                        typeConverter=TypeConverters.toInt)
    predictionAsVector = Param(Params._dummy(), "predictionAsVector",
                               "emit the prediction as a vector of one element, of the kind of the features",
                               typeConverter=TypeConverters.toBoolean)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(maxIter=1000, stepSize=0.1, featuresCol="features", labelCol="label",
                         predictionCol="prediction", predictionAsVector=False, standardization=False)


class GradientDescentRegression(Estimator, _GDParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction", maxIter=1000,
                 stepSize=0.1, numFeatures=None, predictionAsVector=False, standardization=False):
        super().__init__()
        self._set(**self._input_kwargs)

    def setMaxIter(self, value: int):
        return self._set(maxIter=value)

    def setStepSize(self, value: float):
        return self._set(stepSize=value)

    def setFeaturesCol(self, value: str):
        return self._set(featuresCol=value)

    def setLabelCol(self, value: str):
        return self._set(labelCol=value)

    def setPredictionCol(self, value: str):
        return self._set(predictionCol=value)

    def _fit(self, dataset: DataFrame) -> "GradientDescentRegressionModel":
        rows = dataset.select(as_array(dataset, self.getFeaturesCol()).alias("features"), F.col(self.getLabelCol()).alias("label"))
        dim = self.getOrDefault(self.numFeatures) if self.isDefined(self.numFeatures) else common_dimension(rows, "features")
        xtx, xty, m, centre, spread = G.dense_statistics(rows, "features", "label", dim, self.getStandardization())
        w = G.descend(xtx, xty, m, self.getMaxIter(), self.getStepSize())
        weights = np.divide(w[:dim], spread, out=np.zeros(dim), where=spread > 0)
        model = GradientDescentRegressionModel(weights=weights.tolist(), bias=float(w[dim] - weights @ centre))
        return self._copyValues(model)


class GradientDescentRegressionModel(Model, _GDParams, MLReadable, MLWritable):
    def __init__(self, weights=None, bias: float = 0.0):
        super().__init__()
        self.weights = list(weights or [])
        self.bias = float(bias)

    def setPredictionCol(self, value: str):
        return self._set(predictionCol=value)

    def setPredictionAsVector(self, value: bool):
        return self._set(predictionAsVector=value)

    def prediction(self, features: Column) -> Column:
        """``w . x + bias`` where the features are valid, else NULL."""
        dim = len(self.weights)
        product = dot_literal(features, self.weights) if dim <= UNROLLED else dot(features, F.lit(self.weights))
        return F.when(G.valid_features(features, dim), product + F.lit(self.bias))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pred = self.prediction(as_array(dataset, self.getFeaturesCol()))
        if self.getOrDefault(self.predictionAsVector):
            one = F.array(pred)
            pred = F.when(pred.isNotNull(), array_to_vector(one) if is_ml_vector(dataset, self.getFeaturesCol()) else one)
        return dataset.withColumn(self.getPredictionCol(), pred)

    def sql_body(self, arg: str = "features") -> str:
        """The scoring expression as SQL text over an ``array<double>`` argument."""
        dim = len(self.weights)
        parts = " + ".join(f"{arg}[{i}] * CAST({w!r} AS DOUBLE)" for i, w in enumerate(self.weights))
        finite = f"forall({arg}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) != double('inf'))"
        return (f"CASE WHEN {arg} IS NOT NULL AND size({arg}) = {dim} AND {finite} "
                f"THEN {parts} + CAST({self.bias!r} AS DOUBLE) END")

    def register_sql_function(self, spark: SparkSession, name: str) -> None:
        """Register ``name(features array<double>) -> double`` in the session for SQL callers."""
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(features ARRAY<DOUBLE>) RETURNS DOUBLE "
                  f"RETURN {self.sql_body('features')}")

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, instance: GradientDescentRegressionModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        data = self.sparkSession.createDataFrame([(self.instance.weights, self.instance.bias)],
                                                 "weights array<double>, bias double")
        data.coalesce(1).write.mode("overwrite").parquet(f"{path}/data")


class _ModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> GradientDescentRegressionModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        row = self.sparkSession.read.parquet(f"{path}/data").first()
        model = self.cls(weights=list(row["weights"]), bias=row["bias"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
