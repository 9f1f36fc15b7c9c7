"""Modelling prevalence from no-doctor share, income and education.

The panel (one row per state-year) is reduced to its complete rows, split
80/20 by a seeded hash of (year, state name), scaled by training-row
statistics, and fed to three regressors: ordinary least squares, a random
forest of 100 trees and gradient boosting of 100 depth-3 stages. Each is
scored on the holdout (MSE, R-squared) and by 5-fold cross-validation on the
already-scaled training rows; the best is the highest holdout R-squared,
ties to the model listed first. (Scaling before the folds and choosing on the
holdout are kept as the study does them, though both leak a little.)

The scaled table is checkpointed to the shared folder once: the 18 fits
iterate over it many times and must not re-run the survey aggregation, and a
lost executor must not lose it.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.operators import models
from regiopanel.operators.aggregate import ranked
from regiopanel.sources import workspace

FEATURES = ("pct_no_doctor", "avg_median_income", "education_rate")
LABEL_SOURCE = "disability_prevalence"
KEYS = ("year", "state_name")
Z_FEATURES = tuple(f"z_{f}" for f in FEATURES)
SEED = 42
FOLDS = 5
MODEL_SPECS = (
    models.ModelSpec("Linear Regression", 1, models.linear_regression),
    models.ModelSpec("Random Forest", 2, models.random_forest),
    models.ModelSpec("Gradient Boosting", 3, models.gradient_boosting),
)
TREE_MODELS = ("Random Forest", "Gradient Boosting")


def features(panel: DataFrame) -> DataFrame:
    """Complete panel rows: keys, the three features unchanged and ``label``; no imputation."""
    complete = panel.dropna(subset=[*FEATURES, LABEL_SOURCE])
    return complete.select(*KEYS, *FEATURES, F.col(LABEL_SOURCE).alias("label"))


def split(feature_rows: DataFrame) -> DataFrame:
    """Feature rows with ``is_test`` (seed 42, about 20% held out)."""
    return models.hash_split(feature_rows, KEYS, SEED, 20)


def scaled(split_rows: DataFrame) -> DataFrame:
    """Keys, ``is_test``, ``label`` and the three z-scored features (training statistics)."""
    z = models.scale(split_rows, FEATURES, ~F.col("is_test"))
    return z.select(*KEYS, "is_test", "label", *Z_FEATURES)


PARTITIONS = 2


@dataclass
class ModelStudy:
    """The modelling table and the models fitted on it, fitted on demand.

    The table holds one row per state-year, so it stays small whatever the
    survey's size; it is checkpointed once and cut into as few partitions as
    its size needs, because each boosting stage runs several Spark jobs and,
    on small inputs, task count is what costs. Models are fitted the first
    time a result needs them - one model, the three holdout models, or all
    eighteen with the folds - and the fits of one request run concurrently.
    """

    table: DataFrame                      # scaled rows with ``fold`` on training rows
    parallelism: int = 18
    holdout: dict[str, Model] = field(default_factory=dict)
    folds: dict[tuple[str, int], Model] = field(default_factory=dict)
    lock: threading.Lock = field(default_factory=threading.Lock)

    @property
    def train(self) -> DataFrame:
        return self.table.where(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.table.where(F.col("is_test"))

    @classmethod
    def prepare(cls, scaled_rows: DataFrame, parallelism: int = 18) -> "ModelStudy":
        """Assign folds to the training rows and checkpoint the modelling table."""
        train = models.assign_folds(
            scaled_rows.where(~F.col("is_test")), KEYS, FOLDS, SEED, tie_breakers=("label", *Z_FEATURES)
        )
        test = scaled_rows.where(F.col("is_test")).withColumn("fold", F.lit(None).cast("int"))
        workspace.checkpoint_root(scaled_rows.sparkSession)
        # Forests draw their samples by partition, so the layout depends on the keys alone.
        rows = models.assemble(train.unionByName(test), Z_FEATURES).repartition(PARTITIONS, *KEYS).sortWithinPartitions(*KEYS)
        return cls(rows.checkpoint(eager=True), parallelism)

    @classmethod
    def fit(cls, scaled_rows: DataFrame, parallelism: int = 18) -> "ModelStudy":
        """Prepare the table and fit all eighteen models at once."""
        study = cls.prepare(scaled_rows, parallelism)
        study.ensure(names=[s.name for s in MODEL_SPECS], with_folds=True)
        return study

    def ensure(self, names, with_folds: bool = False) -> None:
        """Fit the named models on the training rows (and on each fold) unless already fitted."""
        specs = {s.name: s for s in MODEL_SPECS}
        with self.lock:
            tr = self.train
            jobs = {}
            for name in names:
                if name not in self.holdout:
                    jobs[(name, -1)] = (specs[name].build(), tr)
                if with_folds:
                    for k in range(FOLDS):
                        if (name, k) not in self.folds:
                            jobs[(name, k)] = (specs[name].build(), tr.where(F.col("fold") != k))
            if not jobs:
                return
            fitted = models.fit_all(jobs, self.parallelism)
            self.holdout.update({name: m for (name, k), m in fitted.items() if k == -1})
            self.folds.update({key: m for key, m in fitted.items() if key[1] >= 0})

    def _all(self, with_folds: bool = False) -> None:
        self.ensure([s.name for s in MODEL_SPECS], with_folds)

    # -- predictions and scores -------------------------------------------
    def predictions(self, name: str) -> DataFrame:
        """Holdout rows with the model's ``prediction``."""
        self.ensure([name])
        return self.holdout[name].transform(self.test).select(*KEYS, "label", "prediction")

    def metrics(self) -> DataFrame:
        """``model, mse, r2`` on the holdout, in model order."""
        self._all()
        parts = [
            models.regression_metrics(self.predictions(s.name)).select(
                F.lit(s.name).alias("model"), F.lit(s.position).alias("position"), "mse", "r2"
            )
            for s in MODEL_SPECS
        ]
        return reduce(DataFrame.unionByName, parts)

    def cross_validation(self) -> DataFrame:
        """``model, cv_r2_mean, cv_r2_std`` over the five folds (population deviation)."""
        self._all(with_folds=True)
        parts = []
        for s in MODEL_SPECS:
            for k in range(FOLDS):
                held = self.train.where(F.col("fold") == k)
                preds = self.folds[(s.name, k)].transform(held)
                parts.append(
                    models.regression_metrics(preds).select(
                        F.lit(s.name).alias("model"), F.lit(s.position).alias("position"), "r2"
                    )
                )
        scores = reduce(DataFrame.unionByName, parts)
        return scores.groupBy("model", "position").agg(
            F.avg("r2").alias("cv_r2_mean"), F.stddev_pop("r2").alias("cv_r2_std")
        )

    def summary(self) -> DataFrame:
        """One row per model with holdout and CV scores, and ``is_best``."""
        self._all(with_folds=True)
        joined = self.metrics().join(self.cross_validation(), ["model", "position"], "inner")
        best = joined.orderBy(F.col("r2").desc_nulls_last(), F.col("position")).select("model").limit(1).scalar()
        return joined.select(
            "model",
            F.col("position").cast("int").alias("position"),
            "mse",
            "r2",
            "cv_r2_mean",
            "cv_r2_std",
            (F.col("model") == best).alias("is_best"),
        )

    def selection(self) -> DataFrame:
        """The summary ranked by holdout R-squared: ``rank`` 1 is the chosen model."""
        order = [F.col("r2").desc_nulls_last(), F.col("position")]
        return ranked(self.summary(), order, "rank").select(
            F.col("rank").cast("int").alias("rank"), "model", "mse", "r2", "cv_r2_mean", "cv_r2_std", "is_best"
        ).orderBy("rank")

    def best_name(self) -> DataFrame:
        """The chosen model: highest holdout R-squared, ties to the model listed first."""
        scores = self.metrics()
        best = scores.orderBy(F.col("r2").desc_nulls_last(), F.col("position")).select("model").limit(1).scalar()
        return scores.where(F.col("model") == best).select("model")

    def best_predictions(self) -> DataFrame:
        """Holdout rows with the best model's prediction and the holdout label range."""
        preds = reduce(
            DataFrame.unionByName,
            [self.predictions(s.name).withColumn("model", F.lit(s.name)) for s in MODEL_SPECS],
        )
        chosen = preds.join(self.best_name(), "model", "left_semi")
        spread = self.test.agg(F.struct(F.min("label").alias("lo"), F.max("label").alias("hi"))).scalar()
        return chosen.select(
            *KEYS,
            F.col("label").alias("actual"),
            F.col("prediction").alias("predicted"),
            spread.getField("lo").alias("label_min"),
            spread.getField("hi").alias("label_max"),
        )

    def coefficients(self) -> DataFrame:
        """``term, coefficient`` of the linear fit: intercept, then one per feature."""
        self.ensure(["Linear Regression"])
        lin = self.holdout["Linear Regression"]
        rows = [("intercept", float(lin.intercept))] + [
            (f, float(c)) for f, c in zip(FEATURES, lin.coefficients.toArray())
        ]
        return self.table.sparkSession.createDataFrame(rows, "term string, coefficient double")

    def importances(self) -> DataFrame:
        """``model, feature, importance`` of each tree ensemble (normalised to sum 1)."""
        self.ensure(list(TREE_MODELS))
        rows = []
        for name in TREE_MODELS:
            vec = self.holdout[name].featureImportances.toArray()
            rows += [(name, f, float(v)) for f, v in zip(FEATURES, vec)]
        return self.table.sparkSession.createDataFrame(rows, "model string, feature string, importance double")

    def best_importances(self) -> DataFrame:
        """Feature ranking of the best model when it is a tree ensemble; else no rows."""
        imp = self.importances().join(self.best_name(), "model", "left_semi")
        order = [F.col("importance").desc(), F.col("feature")]
        return ranked(imp, order).select(F.col("position").cast("int"), "feature", "importance")

    def best_coefficients(self) -> DataFrame:
        """Linear coefficients ranked by signed value when OLS is the best model; else no rows."""
        coefs = self.coefficients().where(F.col("term") != "intercept").select(
            F.col("term").alias("feature"), "coefficient", F.lit("Linear Regression").alias("model")
        )
        coefs = coefs.join(self.best_name(), "model", "left_semi")
        order = [F.col("coefficient").desc(), F.col("feature")]
        return ranked(coefs, order).select(F.col("position").cast("int"), "feature", "coefficient")

    def best_ranking(self) -> DataFrame:
        """The best model's features as ``position, feature, score``: importances of a tree model, else coefficients."""
        trees = self.best_importances().select("position", "feature", F.col("importance").alias("score"))
        linear = self.best_coefficients().select("position", "feature", F.col("coefficient").alias("score"))
        return trees.unionByName(linear)


BACKTEST_SCHEMA = (
    "year int, n_train bigint, n_test bigint, mse_last_value double, mse_linear double, mse_random_forest double, mse_gradient_boosting double"
)


def _last_value_error(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: the test rows' number, and their squared error if each state simply repeats its latest figure."""
    yearly = train.groupBy("state_name", "year").agg(F.avg("label").alias("label"))
    last = yearly.groupBy("state_name").agg(F.max_by("label", "year").alias("last"))
    overall = train.agg(F.avg("label")).scalar()
    guess = F.coalesce("last", overall)
    return test.join(last, "state_name", "left").agg(F.count("*").alias("n_test"), F.avg(F.pow(F.col("label") - guess, 2)).alias("mse_last_value"))


def year_ahead_backtest(feature_rows: DataFrame, parallelism: int = 18) -> DataFrame:
    """How well each year is predicted from the years before it, by the three models and by repeating the last figure.

    Every year that at least two others precede is a test year. Its models are fitted anew on all earlier
    rows, with features scaled by those rows alone, so later years have no part in its result. A state
    without an earlier figure is guessed at the mean of all training labels. All models of all years are fitted
    concurrently; the table has one row per state-year and does not grow with the survey.
    """
    spark = feature_rows.sparkSession
    workspace.checkpoint_root(spark)
    rows = feature_rows.checkpoint()
    years = sorted(r.year for r in rows.select("year").distinct().collect() if r.year is not None)
    prepared, jobs = {}, {}
    for year in years[2:]:
        known = rows.where(F.col("year") <= year).withColumn("is_test", F.col("year") == year)
        table = models.assemble(scaled(known), Z_FEATURES).repartition(PARTITIONS, *KEYS).sortWithinPartitions(*KEYS, "label", *Z_FEATURES)
        prepared[year] = table.checkpoint()
        for spec in MODEL_SPECS:
            jobs[year, spec.name] = (spec.build(), prepared[year].where(~F.col("is_test")))
    fitted = models.fit_all(jobs, parallelism)
    parts = [spark.createDataFrame([], BACKTEST_SCHEMA)]
    for year, table in prepared.items():
        train, test = table.where(~F.col("is_test")), table.where("is_test")
        errors = []
        predicted = test
        for spec in MODEL_SPECS:
            model, name = fitted[year, spec.name], "mse_" + spec.name.lower().replace(" ", "_").replace("_regression", "")
            predicted = model.transform(predicted, {model.predictionCol: name})
            errors.append(F.avg(F.pow(F.col("label") - F.col(name), 2)).alias(name))
        n_train = train.agg(F.count("*")).scalar()
        parts.append(_last_value_error(train, test).crossJoin(predicted.agg(*errors)).select(
            F.lit(year).cast("int").alias("year"), n_train.alias("n_train"), "n_test", "mse_last_value", *[f"mse_{m}" for m in ("linear", "random_forest", "gradient_boosting")]))
    return reduce(DataFrame.unionByName, parts)
