"""MLlib model wrappers: boosted trees with early stopping, forests, networks.

Boosted regressors train until the validation loss after every round has not
fallen for a number of rounds, and predict with the trees up to the best round.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier, MultilayerPerceptronClassifier, OneVsRest, \
    RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.operators import boosting

# Settings of the boosted regressors; ``maxIter`` is only a last resort, patience ends a fit.
LEAFWISE = dict(maxIter=50000, maxDepth=5, stepSize=0.1, featureSubsetStrategy="0.9", subsamplingRate=0.8, seed=0)
DEEP = dict(maxIter=10000, maxDepth=12, minInstancesPerNode=150, subsamplingRate=0.7, featureSubsetStrategy="0.3", stepSize=0.1,
            seed=0)
#: Rounds without a lower validation loss that end a fit; raise them where training time matters less than the last bit of error.
PATIENCE = 10
#: Rounds trained before the validation loss is looked at for the first time.
FIRST_ROUNDS = 30


def assemble(df: DataFrame, feature_cols, out: str = "features") -> DataFrame:
    """Dense feature vector of ``feature_cols`` (nulls must be filled before)."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol=out, handleInvalid="keep").transform(df)


def best_iteration(losses, patience: int) -> int:
    """1-based round with the lowest loss, scanning until ``patience`` rounds pass without improvement."""
    best, best_round = float("inf"), 0
    for i, loss in enumerate(losses, start=1):
        if loss < best:
            best, best_round = loss, i
        elif i - best_round >= patience:
            break
    return max(best_round, 1)


def first_trees(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """A boosted regressor cut to its first ``rounds`` trees, which scores rows in one step and can be saved."""
    sc = SparkContext.getOrCreate()
    regression = sc._jvm.org.apache.spark.ml.regression
    trees = sc._gateway.new_array(regression.DecisionTreeRegressionModel, rounds)
    weights = sc._gateway.new_array(sc._jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(model.trees[:rounds], model.treeWeights)):
        trees[i], weights[i] = tree._java_obj, float(weight)
    cut = GBTRegressionModel(regression.GBTRegressionModel(model.uid, trees, weights))
    return cut.setFeaturesCol(model.getFeaturesCol()).setPredictionCol(model.getPredictionCol())


@dataclass
class BoostedFit:
    model: GBTRegressionModel   # cut to the best round
    best_round: int
    losses: list = field(default_factory=list)

    def transform(self, df: DataFrame) -> DataFrame:
        """Predictions at the best round (column ``prediction``)."""
        return self.model.transform(df)


def fit_boosted_regressor(train: DataFrame, valid: DataFrame | None, params: dict, patience: int,
                          label: str = "label", features: str = "features") -> BoostedFit:
    """Boosted regression trees, trained until ``patience`` rounds bring no lower loss on ``valid``.

    ``maxIter`` rounds at most are trained; without ``valid``, exactly as many.
    Predictions use the trees up to the best round.  Trees of moderate depth grow
    on from round to round (``boosting``).  Deeper ones are MLlib's, which can't
    continue a fit: while the lowest loss is too recent to stop, the fit is
    repeated with twice the rounds, whose first trees are the same.
    """
    if boosting.can_grow(params):
        trees, losses, thresholds = boosting.grow(
            train, valid, params, lambda seen: best_iteration(seen, patience) + patience <= len(seen), label, features)
        best = len(trees) if valid is None else best_iteration(losses, patience)
        return BoostedFit(boosting.as_model(train.sparkSession, trees[:best], thresholds, label, features), best, losses)
    most = params["maxIter"]
    rounds = most if valid is None else min(most, max(FIRST_ROUNDS, patience + 1))
    while True:
        model = GBTRegressor(featuresCol=features, labelCol=label, **params | {"maxIter": rounds}).fit(train)
        if valid is None:
            return BoostedFit(model, model.getNumTrees, [])
        losses = list(model.evaluateEachIteration(valid, "squared"))
        best = best_iteration(losses, patience)
        if best + patience <= rounds or rounds == most:
            return BoostedFit(first_trees(model, best), best, losses[:best + patience])
        rounds = min(most, 2 * rounds)


def tree_nodes(model: GBTRegressionModel, path: str) -> DataFrame:
    """The trees as a table, by way of a copy saved at ``path``: tree, node, feature (index; null in leaves) and threshold."""
    model.save(path)
    node = F.when(F.col("nodeData.leftChild") >= 0, F.col("nodeData.split"))
    return (SparkSession.active().read.parquet(f"{path}/data")
            .select(F.col("treeID").alias("tree"), F.col("nodeData.id").alias("node"), node.alias("split"))
            .select("tree", "node", F.col("split.featureIndex").alias("feature"),
                    F.when(F.col("split.numCategories") == -1, F.get("split.leftCategoriesOrThreshold", F.lit(0))).alias("threshold")))


def non_negative(col) -> F.Column:
    """Negative predictions replaced by 0."""
    return F.greatest(F.col(col) if isinstance(col, str) else col, F.lit(0.0))


def negative_mean_repair(df: DataFrame, col: str) -> DataFrame:
    """The literal repair: negatives replaced by the mean of the negatives (still negative)."""
    m = df.where(F.col(col) < 0).agg(F.avg(col)).first()[0]
    return df if m is None else df.withColumn(col, F.when(F.col(col) < 0, F.lit(m)).otherwise(F.col(col)))


def parallel(fn, items, workers: int = 5):
    """Run independent model fits as concurrent Spark jobs (one thread per fit)."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(fn, items))


def feature_importance(fit: BoostedFit, names) -> list[tuple[str, float]]:
    """(feature, importance) pairs, summing to 1: the mean share of gain over the trees that predictions use."""
    trees = [tree.featureImportances.toArray() for tree in fit.model.trees]
    total = sum(trees)
    return [(n, float(v)) for n, v in zip(names, total / max(total.sum(), 1e-300))]


# ---------------------------------------------------------------- classifiers

def one_vs_rest_boosted(train: DataFrame, classes: int, params: dict, label: str = "label",
                        features: str = "features") -> object:
    """One boosted binary model per class, fitted concurrently."""
    gbt = GBTClassifier(featuresCol=features, labelCol=label, **params)
    return OneVsRest(classifier=gbt, featuresCol=features, labelCol=label, parallelism=classes).fit(train)


def ovr_probabilities(model, df: DataFrame, classes: int, out: str = "probs") -> DataFrame:
    """Class probabilities from one-vs-rest boosted margins: sigmoid(2m) per class, normalised."""
    scored = model.transform(df).withColumn("_raw", vector_to_array("rawPrediction"))
    ps = [F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * F.get("_raw", i))) for i in range(classes)]
    total = sum(ps[1:], ps[0])
    return scored.withColumn(out, F.array(*[p / total for p in ps])).drop("_raw")


def probability_array(model, df: DataFrame, out: str = "probs") -> DataFrame:
    """A classifier's probability vector as an array column."""
    return model.transform(df).withColumn(out, vector_to_array("probability"))


def forest_classifier(train: DataFrame, trees: int = 10, depth: int = 8, seed: int = 0, label: str = "label",
                      features: str = "features"):
    """Random forest split by entropy."""
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees, impurity="entropy",
                                  maxDepth=depth, minInstancesPerNode=2, seed=seed).fit(train)


def network_classifier(train: DataFrame, n_features: int, classes: int, hidden=(100, 5, 100), max_iter: int = 50,
                       seed: int = 0, label: str = "label", features: str = "features"):
    """Feed-forward network with a softmax output layer."""
    layers = [n_features, *hidden, classes]
    return MultilayerPerceptronClassifier(featuresCol=features, labelCol=label, layers=layers, maxIter=max_iter,
                                          blockSize=128, seed=seed).fit(train)
