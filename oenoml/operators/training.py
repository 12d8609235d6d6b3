"""Fitting, scoring, tuning and comparing classifiers with Spark MLlib.

Training data stays distributed: MLlib grows forests and fits logistic
models across the executors.  Balancing copies are passed as an instance
weight (``weightCol``), so a class repeated k times is never materialised k
times.  During tuning the inner training and holdout rows are persisted
once and reused by every candidate, then released.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oenoml.functions.columns import FEATURES
from oenoml.operators.evaluation import summarize

VECTOR = "features"
TARGET = "label"
# Rows that a task holds while a model is fitted.  With 20 trees MLlib keeps about 300
# bytes for each of them, 700 with node ids; with 200 trees it keeps three times as many.
FIT_ROWS_PER_TASK = 250_000
# Rows of all models together that are fitted at the same time.
ROWS_AT_ONCE = 8_000_000
# Trees up to this depth keep no node ids: finding nodes from the root takes some more
# time, but large tables stay in memory.
SHALLOW = 5


def assemble(df: DataFrame, features: Sequence[str] = FEATURES, out: str = VECTOR) -> DataFrame:
    """Pack the feature columns, in the given order, into one vector."""
    return VectorAssembler(inputCols=list(features), outputCol=out,
                           handleInvalid="error").transform(df)


def with_target(df: DataFrame, label: str) -> DataFrame:
    """The label as the double column MLlib expects."""
    return df.withColumn(TARGET, F.col(label).cast("double"))


def forest(num_trees: int = 20, max_depth: int = 5, max_bins: int = 32, seed: int = 42,
           weight: str | None = None, **params) -> RandomForestClassifier:
    """A multiclass random forest (Gini, bootstrap, automatic feature subsets).

    Node ids are cached between levels so deep trees do not re-route every
    row from the root at each level.  Shallow ones do without, which more than
    halves the memory of a row and gives the same trees."""
    params.setdefault("cacheNodeIds", max_depth > SHALLOW)
    params.setdefault("maxMemoryInMB", 512)
    rf = RandomForestClassifier(featuresCol=VECTOR, labelCol=TARGET, numTrees=num_trees,
                                maxDepth=max_depth, maxBins=max_bins, seed=seed, **params)
    if weight:
        rf.setWeightCol(weight)
    return rf


def logistic(max_iter: int = 100, weight: str | None = None, **params) -> LogisticRegression:
    """A multinomial logistic regression."""
    lr = LogisticRegression(featuresCol=VECTOR, labelCol=TARGET, maxIter=max_iter,
                            family="multinomial", **params)
    if weight:
        lr.setWeightCol(weight)
    return lr


def prepare(df: DataFrame, label: str | None, features: Sequence[str] = FEATURES) -> DataFrame:
    """Feature vector plus, when a label is given, the double target."""
    out = assemble(df, features)
    return with_target(out, label) if label else out


def dealt(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Deal a large table over so many tasks that none holds more than about
    ``FIT_ROWS_PER_TASK`` rows.  ``rows`` is its size, or a bound of it, if known."""
    tasks = -(-(df.count() if rows is None else rows) // FIT_ROWS_PER_TASK)
    return df if tasks <= 1 else df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism))


def fit(estimator: Estimator, train: DataFrame, rows: int | None = None) -> Model:
    """Fit an estimator on prepared rows, ``rows`` of them if that is known."""
    return estimator.fit(dealt(train, rows))


def fit_each(run: Callable, rows: dict, parallelism: int) -> list:
    """``run(key)`` for every key of ``rows``, which tells how many rows it fits.

    Small fits run ``parallelism`` at a time.  A large one keeps all cores busy by
    itself, and several would push each other's rows out of memory, so these run one
    after another."""
    small = [key for key, n in rows.items() if n * parallelism <= ROWS_AT_ONCE]
    with ThreadPoolExecutor(max(1, parallelism)) as pool:
        found = dict(zip(small, pool.map(run, small)))
    return [found[key] if key in found else run(key) for key in rows]


def score(model: Model, df: DataFrame, keep: Sequence[str],
          probability: bool = False) -> DataFrame:
    """Scored rows: the ``keep`` columns, prediction and optionally the class
    probabilities as an array of doubles (index = class id)."""
    out = model.transform(df)
    cols = [F.col(c) for c in keep] + [F.col("prediction")]
    if probability:
        cols.append(vector_to_array(F.col("probability")).alias("probability"))
    return out.select(*cols)


def tune(estimator: Estimator, param_maps: Sequence[dict], inner_train: DataFrame,
         inner_holdout: DataFrame, label: str, metric: str = "accuracy",
         weight: str | None = None, parallelism: int = 4) -> list[dict]:
    """Fit every candidate on ``inner_train`` and score it on ``inner_holdout``.

    Returns one dict per candidate, in input order, with its accuracy and
    weighted F1.  Candidates are fitted concurrently (``parallelism``
    threads submit independent Spark jobs), the last ones first: a grid that
    ends with its largest candidates then keeps all threads busy to the end.
    Both inputs are persisted for the duration and released afterwards.
    """
    inner_train = inner_train.persist(StorageLevel.MEMORY_AND_DISK)
    inner_holdout = inner_holdout.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def run(i: int) -> dict:
            model = estimator.fit(inner_train, param_maps[i])
            result = summarize(model.transform(inner_holdout), label, weight=weight)
            return {"index": i, "accuracy": result["accuracy"],
                    "weighted_f1": result["weighted_f1"]}
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(run, reversed(range(len(param_maps)))))[::-1]
    finally:
        inner_train.unpersist()
        inner_holdout.unpersist()
    return results


def pick_best(results: list[dict], metric: str = "accuracy") -> int:
    """Index of the best candidate; the lowest index wins a tie."""
    best, best_value = 0, None
    for r in results:
        value = r[metric] if r[metric] is not None else float("-inf")
        if best_value is None or value > best_value:
            best, best_value = r["index"], value
    return best


def compare(estimators: Sequence[tuple[str, Estimator]], train: DataFrame, holdout: DataFrame,
            label: str) -> list[dict]:
    """Fit each named estimator on the same rows and score the same holdout;
    results keep the input order."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    holdout = holdout.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = []
        for position, (name, est) in enumerate(estimators, start=1):
            model = est.fit(train)
            result = summarize(model.transform(holdout), label)
            out.append({"name": name, "position": position, **result})
        return out
    finally:
        train.unpersist()
        holdout.unpersist()
