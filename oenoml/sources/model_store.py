"""Saved classifier directories: metadata, saving and loading.

A saved model is an MLlib directory whose ``metadata`` JSON names the model
class.  Loading dispatches on that class name, read through Spark (any
file system, any part-file name).  Next to the model we keep a one-row
``preparation`` record with the feature order and the label mapping, so the
scoring job feeds features in the order the model was trained on and maps
class ids back to the training labels.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Model classes the scoring jobs can load, by the last part of their class name.
LOADERS = {
    "RandomForestClassificationModel": RandomForestClassificationModel,
    "LogisticRegressionModel": LogisticRegressionModel,
}

# A classifier saved together with the steps that prepare its input.
PIPELINE = "PipelineModel"

PREPARATION = "preparation"
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


class UnsupportedModelError(ValueError):
    """The saved model is of a type the scoring jobs cannot load."""


def parse_metadata(df: DataFrame, text: str = "metadata") -> DataFrame:
    """Adds model_type (text after the last '.' of the top-level string
    'class'), num_trees, max_depth and max_bins (integers in the top-level
    'paramMap').  Each is null when the text is not a JSON object or the
    field is missing or of another type; white space does not matter."""
    v = F.try_parse_json(F.col(text))
    df = df.withColumn("_v", F.when(F.schema_of_variant(v).startswith("OBJECT"), v))
    cls = F.expr("variant_get(_v, '$.class')")
    cls_text = F.when(F.schema_of_variant(cls) == "STRING", F.expr("variant_get(_v, '$.class', 'string')"))
    out = df.withColumn("model_class", cls_text).withColumn(
        "model_type", F.substring_index(F.col("model_class"), ".", -1))
    for param, name in (("numTrees", "num_trees"), ("maxDepth", "max_depth"), ("maxBins", "max_bins")):
        node = F.expr(f"variant_get(_v, '$.paramMap.{param}')")
        value = F.expr(f"try_variant_get(_v, '$.paramMap.{param}', 'int')")
        out = out.withColumn(name, F.when(F.schema_of_variant(node).isin(*_INTEGER_TYPES), value))
    return out.drop("_v")


def directory(path: Column) -> Column:
    """A model path with trailing '/' removed: both name the same directory."""
    return F.regexp_replace(path, "/+$", "")


def save(model, path: str, features: list[str], labels: list | None = None) -> None:
    """Write the model, replacing any model saved there, plus its preparation record."""
    model.write().overwrite().save(path)
    spark = SparkSession.getActiveSession()
    record = json.dumps({"features": list(features), "labels": labels})
    spark.createDataFrame([(record,)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{path.rstrip('/')}/{PREPARATION}")


def describe(spark: SparkSession, path: str) -> DataFrame:
    """One row read from a saved directory: model_path, model_type,
    num_features and num_classes from its metadata."""
    meta = spark.read.text(f"{path.rstrip('/')}/metadata")
    parsed = parse_metadata(meta, "value")
    return parsed.select(
        F.lit(path).alias("model_path"), "model_type",
        F.expr("try_variant_get(try_parse_json(value), '$.numFeatures', 'int')").alias("num_features"),
        F.expr("try_variant_get(try_parse_json(value), '$.numClasses', 'int')").alias("num_classes"))


def model_type(spark: SparkSession, path: str) -> str | None:
    """The saved model's type, read from its metadata before loading."""
    row = describe(spark, path).select("model_type").first()
    return None if row is None else row["model_type"]


def classifier_type(spark: SparkSession, path: str) -> str | None:
    """``model_type``, or for a saved pipeline the type of the classifier in it."""
    kind = model_type(spark, path)
    if kind != PIPELINE:
        return kind
    stages = parse_metadata(spark.read.text(f"{path.rstrip('/')}/stages/*/metadata"), "value")
    return next((r[0] for r in stages.select("model_type").collect() if (r[0] or "").endswith(("ClassificationModel", "RegressionModel"))), None)


def load(spark: SparkSession, path: str):
    """Load a forest or logistic model, or a pipeline around one, by the type its
    metadata names; any other type is an error naming it."""
    kind = classifier_type(spark, path)
    loader = LOADERS.get(kind or "")
    if loader is None:
        raise UnsupportedModelError(f"unsupported model type {kind!r} at {path}")
    return (PipelineModel if model_type(spark, path) == PIPELINE else loader).load(path)


def preparation(spark: SparkSession, path: str) -> dict:
    """The feature order and label mapping saved with a model."""
    row = spark.read.text(f"{path.rstrip('/')}/{PREPARATION}").first()
    return json.loads(row["value"])
