"""Feature preparation as Spark ML stages.

`ZScaler` centres and scales numeric columns with the training mean and the
*population* deviation (a constant column gets scale 1), which MLlib's
StandardScaler does not do (it uses the sample deviation and does not centre
by default). Being an Estimator, it is refitted inside every cross-validation
fold and saved with the pipeline.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _ZScalerParams(HasInputCols, HasOutputCols):
    pass


class ZScalerModel(Model, _ZScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "training means", typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "training population deviations", typeConverter=TypeConverters.toListFloat)

    def __init__(self, inputCols=None, outputCols=None, means=None, scales=None):
        super().__init__()
        kwargs = {k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols, means=means, scales=scales).items() if v is not None}
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = []
        for c, o, m, s in zip(
            self.getOrDefault(self.inputCols), self.getOrDefault(self.outputCols),
            self.getOrDefault(self.means), self.getOrDefault(self.scales),
        ):
            cols.append(((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(o))
        return dataset.select("*", *cols)


class ZScaler(Estimator, _ZScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        kwargs = {k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols).items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> ZScalerModel:
        cols = self.getOrDefault(self.inputCols)
        row = dataset.agg(
            *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
        ).first()
        means = [float(row[f"m{i}"] or 0.0) for i in range(len(cols))]
        scales = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(cols))]
        return ZScalerModel(inputCols=cols, outputCols=self.getOrDefault(self.outputCols), means=means, scales=scales)


def feature_stages(numeric: Sequence[str], categorical: Sequence[str], output: str = "features") -> list:
    """z-scored numerics and one-hot categories (alphabetical slots; unseen or null is all zeros)."""
    return [
        ZScaler(inputCols=list(numeric), outputCols=[f"{c}__z" for c in numeric]),
        FeatureAssembler(numeric=list(numeric), categorical=list(categorical), output=output),
    ]


class FeatureAssemblerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    numeric = Param(Params._dummy(), "numeric", "numeric columns", typeConverter=TypeConverters.toListString)
    vocabulary = Param(Params._dummy(), "vocabulary", "JSON {column: sorted labels}", typeConverter=TypeConverters.toString)
    output = Param(Params._dummy(), "output", "vector column", typeConverter=TypeConverters.toString)

    def __init__(self, numeric=None, vocabulary=None, output=None):
        super().__init__()
        kwargs = {k: v for k, v in dict(numeric=numeric, vocabulary=vocabulary, output=output).items() if v is not None}
        self._set(**kwargs)

    def names(self) -> list[str]:
        vocab = json.loads(self.getOrDefault(self.vocabulary))
        return list(self.getOrDefault(self.numeric)) + [f"{c}_{lab}" for c, labs in vocab.items() for lab in labs]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vocab = json.loads(self.getOrDefault(self.vocabulary))
        parts = [F.col(f"{c}__z") for c in self.getOrDefault(self.numeric)]
        for c, labs in vocab.items():
            parts += [F.when(F.col(c) == F.lit(lab), F.lit(1.0)).otherwise(F.lit(0.0)) for lab in labs]
        return dataset.withColumn(self.getOrDefault(self.output), array_to_vector(F.array(*[p.cast("double") for p in parts])))


class FeatureAssembler(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learn each categorical column's labels (a bounded vocabulary) and assemble one
    dense vector: z-scored numerics, then one 0/1 slot per label in alphabetical
    order. A label unseen in training, or null, leaves all its slots at zero."""

    numeric = Param(Params._dummy(), "numeric", "numeric columns", typeConverter=TypeConverters.toListString)
    categorical = Param(Params._dummy(), "categorical", "categorical columns", typeConverter=TypeConverters.toListString)
    output = Param(Params._dummy(), "output", "vector column", typeConverter=TypeConverters.toString)

    def __init__(self, numeric=None, categorical=None, output=None):
        super().__init__()
        kwargs = {k: v for k, v in dict(numeric=numeric, categorical=categorical, output=output).items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> FeatureAssemblerModel:
        vocab = {}
        for c in self.getOrDefault(self.categorical):
            vals = [r[0] for r in dataset.select(F.col(c).cast("string")).where(F.col(c).isNotNull()).distinct().collect()]
            vocab[c] = sorted(vals)
        return FeatureAssemblerModel(
            numeric=self.getOrDefault(self.numeric), vocabulary=json.dumps(vocab), output=self.getOrDefault(self.output)
        )


def feature_pipeline(numeric: Sequence[str], categorical: Sequence[str], estimator) -> Pipeline:
    return Pipeline(stages=[*feature_stages(numeric, categorical), estimator])


def feature_names(model, numeric: Sequence[str], categorical: Sequence[str]) -> list[str]:
    """Names of the assembled vector's slots: numerics, then `category_VALUE` per one-hot slot."""
    for s in model.stages:
        if isinstance(s, FeatureAssemblerModel):
            return s.names()
    return list(numeric)
