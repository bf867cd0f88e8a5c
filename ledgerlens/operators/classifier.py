"""A reportable-address classifier trained on the labelled dataset with Spark ML.

Every address is described by its count, value, token and timing features and by the means of
its neighbours in the whole transfer graph (not the label mean, which would leak labels).
Counts and amounts are heavy-tailed, so each is compressed with ``log1p`` before scaling.
Training and scoring are distributed Spark ML stages; nothing is collected.
"""

from __future__ import annotations

from statistics import mean, stdev

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.sinks import cut_lineage


def _columns(inputs: DataFrame) -> list[str]:
    return [c for c in inputs.columns if c != "address"]


def model_inputs(features: DataFrame, neighbour_means: DataFrame) -> DataFrame:
    """``address`` plus every column of both tables, log-compressed, for every address."""
    joined = features.join(neighbour_means, "address")
    return joined.select(
        "address",
        *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in _columns(joined)],
    )


def _pipeline(columns: list[str], reg: float) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=columns, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="x", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="x", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=100
            ),
        ]
    )


def train(inputs: DataFrame, labelled: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit on the labelled addresses (``address``, ``label``)."""
    rows = inputs.join(labelled.select("address", F.col("label").cast("double")), "address")
    return _pipeline(_columns(inputs), reg).fit(rows)


def score(model: PipelineModel, inputs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``address, score, label``: probability of being reportable for every address, with
    the known label where there is one."""
    scored = model.transform(inputs).select(
        "address", vector_to_array("probability")[1].alias("score")
    )
    if labelled is None:
        return scored.withColumn("label", F.lit(None).cast("int"))
    return scored.join(labelled.select("address", "label"), "address", "left")


def held_out_auc(
    inputs: DataFrame, labelled: DataFrame, folds: int = 5, reg: float = 0.01
) -> tuple[float | None, float | None]:
    """How well such models rank labelled addresses they were not trained on: the mean area under
    the ROC curve over the folds, and its standard deviation.

    An address's fold follows from a hash of it. Folds without both labels can't be judged; with
    fewer than two others both figures are None.
    """
    rows = cut_lineage(
        inputs.join(labelled.select("address", F.col("label").cast("double")), "address").withColumn(
            "fold", F.crc32("address") % folds
        )
    )
    both = rows.groupBy("fold").agg(F.count_distinct("label").alias("labels")).where("labels = 2")
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    judged = sorted(r["fold"] for r in both.collect())
    if len(judged) < 2:
        return None, None
    areas = []
    for fold in judged:
        model = _pipeline(_columns(inputs), reg).fit(rows.where(F.col("fold") != fold))
        areas.append(evaluator.evaluate(model.transform(rows.where(F.col("fold") == fold))))
    return mean(areas), stdev(areas)
