"""Gradient boosting that ends when its caller says so, and can be stopped and taken up again.

Spark ML's ``GBTRegressor`` fits a given number of trees, starts from the first one each
time and tells the validation loss only afterwards. It is several times faster than
fitting one tree after the other from here, so long trainings let it fit as many trees as
are needed at least, then twice as many, until the loss says that these are enough.
Short ones fit each tree as a ``DecisionTreeRegressor`` to what the trees before it leave over. Either way the
result is an ordinary ``GBTRegressionModel``: for the same settings it has the same trees.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor, GBTRegressionModel, GBTRegressor
from pyspark.ml.util import Identifiable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.sources.tables import ensure_checkpoint_dir

#: Trees after which the forecasts of all rows are stored anew, and after which progress is saved.
CHECKPOINT_EVERY = 10
SAVE_EVERY = 25


@dataclass
class Progress:
    """The trees fitted so far, the weight of each, and the validation loss after each."""

    trees: list[DecisionTreeRegressionModel] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)

    def model(self, n_trees: int, n_features: int, start: int = 0) -> GBTRegressionModel:
        """The trees from ``start`` up to ``n_trees`` as one model."""
        context = SparkSession.active().sparkContext
        package = context._jvm.org.apache.spark.ml.regression
        trees = context._gateway.new_array(package.DecisionTreeRegressionModel, n_trees - start)
        weights = context._gateway.new_array(context._jvm.double, n_trees - start)
        for i in range(start, n_trees):
            trees[i - start], weights[i - start] = self.trees[i]._java_obj, self.weights[i]
        uid = Identifiable().uid.replace("Identifiable", "GBTRegressor")
        return GBTRegressionModel(package.GBTRegressionModel(uid, trees, weights, n_features))

    def save(self, spark: SparkSession, path: str, n_features: int, start: int) -> None:
        """Write the trees from ``start`` on beside those saved before; the losses, written last, say that they are whole."""
        n = len(self.trees)
        self.model(n, n_features, start).write().overwrite().save(f"{path}/upto={n}/model")
        losses = spark.createDataFrame([(n, self.losses[start:])], "n int, losses array<double>")
        losses.coalesce(1).write.mode("overwrite").parquet(f"{path}/upto={n}/losses")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Progress:
        """All that is saved under ``path``; without anything, no trees."""
        progress = cls()
        try:
            parts = spark.read.parquet(f"{path}/upto=*/losses").orderBy("n").collect()
        except AnalysisException:
            return progress
        # a part saved later may hold earlier trees too: take the newest, then those that lead up to it
        chain, start = [], parts[-1].n
        for part in reversed(parts):
            if part.n == start:
                chain.insert(0, part)
                start -= len(part.losses)
        for part in chain:
            model = GBTRegressionModel.load(f"{path}/upto={part.n}/model")
            progress.trees += model.trees
            progress.weights += model.treeWeights
            progress.losses += part.losses
        return progress


def boost(
    train: DataFrame, valid: DataFrame, settings: dict, seed: int, ended, path: str | None = None, at_least: int | None = None
) -> Progress:
    """Fit trees until there are ``maxIter`` or ``ended(losses)`` says so, and perhaps some more.

    ``train`` and ``valid`` have features, target and weight. ``settings`` are those of a
    ``GBTRegressor`` with squared error. With a ``path``, progress is saved there and
    taken up from there; it must belong to the same rows and settings. ``at_least`` is a
    number of trees before which ``ended`` is not expected: where ``maxIter`` is larger, that
    many are fitted at once, and twice as many each time that they were too few.
    """
    spark, tree_settings = train.sparkSession, dict(settings)
    most, step = tree_settings.pop("maxIter"), tree_settings.pop("stepSize")
    share = tree_settings.pop("subsamplingRate", 1.0)
    ensure_checkpoint_dir(spark)
    progress = Progress.load(spark, path) if path else Progress()
    if at_least and at_least < most:
        learner = GBTRegressor(labelCol="target", weightCol="weight", seed=seed, **settings)
        rows = None
        while len(progress.trees) < most and not ended(progress.losses):
            # every level of every tree is a job that carries the plan of its rows, and runs where these are cached:
            # stored rows have a short plan, and those of many members spread over all executors
            if rows is None:
                rows = train.select("features", "target", "weight").checkpoint()
            model = learner.setMaxIter(min(most, max(at_least, 2 * len(progress.trees)))).fit(rows)
            progress = Progress(model.trees, model.treeWeights, model.evaluateEachIteration(valid, "squared"))
            if path:
                progress.save(spark, path, model.numFeatures, 0)
        return progress

    columns = ["features", "target", "weight"]
    rows = train.select(*columns, F.lit(False).alias("held_out"))
    rows = rows.unionByName(valid.select(*columns, F.lit(True).alias("held_out")))
    n_features = len(train.select("features").first()[0])
    if progress.trees:
        rows = progress.model(len(progress.trees), n_features).setPredictionCol("forecast").transform(rows)
    else:
        rows = rows.withColumn("forecast", F.lit(0.0))
    # ``current`` adds the newest trees to the stored forecasts as it is read, so that its plan stays short:
    # a table stored per tree would nest all earlier ones in its plan
    rows = current = rows.persist()
    stored = saved = len(progress.trees)
    learner = DecisionTreeRegressor(labelCol="left_over", weightCol="weight", **tree_settings)
    # expressions as text: one call to the JVM each, since many members' small steps share one Python process
    while len(progress.trees) < most and not ended(progress.losses):
        n = len(progress.trees)
        # the first tree fits the target itself, later ones the loss's slope, twice what is left over
        left_over = "2 * (target - forecast)" if n else "target"
        learn = current.where("not held_out").selectExpr("features", "weight", f"{left_over} AS left_over")
        if share < 1:
            learn = learn.sample(share, seed=seed + n)
        progress.trees.append(learner.setSeed(seed + n).fit(learn))
        progress.weights.append(step if n else 1.0)
        newest = progress.model(n + 1, n_features, stored).setPredictionCol("added")
        current = newest.transform(rows).selectExpr(*columns, "held_out", "forecast + added AS forecast")
        loss = "sum(weight * pow(target - forecast, 2)) / sum(weight)"
        progress.losses.append(current.where("held_out").selectExpr(loss).first()[0])
        if n + 1 - stored == CHECKPOINT_EVERY:
            current = current.checkpoint().persist()
            rows.unpersist()
            rows, stored = current, n + 1
        if path and len(progress.trees) % SAVE_EVERY == 0:
            progress.save(spark, path, n_features, saved)
            saved = len(progress.trees)
    rows.unpersist()
    # a few trees are fitted again sooner than saved and loaded
    if path and saved < len(progress.trees) and len(progress.trees) > SAVE_EVERY:
        progress.save(spark, path, n_features, saved)
    return progress
