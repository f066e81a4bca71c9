"""Risk models: fitting, fold-wise cross-validation, out-of-fold scores and leakage controls.

Each fit takes the features as :class:`~churnlens.operators.features.FeatureEncoder`
encodes them, which is refitted on the training rows of every fold. Tree models are
MLlib estimators over a vector column. Logistic models take a few Newton steps,
each one pass over the training rows where they are stored: nothing is shuffled or
cached, so their memory and disk don't grow with the table.
Fold fits are independent Spark jobs and are
submitted from a small thread pool so the cluster runs them side by side.
Customer rows never leave the executors; only fitted models and small metric
tables reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens import config as C
from churnlens.operators.evaluation import brier_score, ranking_summary, threshold_metrics
from churnlens.operators.features import FeatureEncoder, fit_encoder
from churnlens.operators.ordering import hash_positions
from churnlens.session import checkpoint_dir, freeing_shuffles, round_tables

Y, KEY = "churned", "customer_id"
#: Most training rows in one partition, about, so that a task's share doesn't grow with the table.
PARTITION_ROWS = 500_000


@dataclass(frozen=True)
class ModelSettings:
    """Hyper-parameters of the four classifiers (defaults follow the published setup).

    Forest trees end where a leaf would hold fewer than `min_leaf` rows; `tree_depth` is the most that MLlib allows.
    """

    c: float = 1.0
    max_iter: int = 5000
    tol: float = 1e-7
    trees: int = 500
    tree_depth: int = 30
    min_leaf: int = 5
    boost_rounds: int = 300
    boost_step: float = 0.05
    boost_depth: int = 4
    seed: int = C.SEED
    parallelism: int = 4
    tree_memory_mb: int = 2048


DEFAULT_SETTINGS = ModelSettings()


def estimator(name: str, settings: ModelSettings):
    """The MLlib estimator for the name of a tree model."""
    if name == "random_forest":
        return RandomForestClassifier(labelCol=Y, numTrees=settings.trees, maxDepth=settings.tree_depth,
                                      minInstancesPerNode=settings.min_leaf, featureSubsetStrategy="sqrt",
                                      maxMemoryInMB=settings.tree_memory_mb, cacheNodeIds=True, seed=settings.seed)
    if name == "gradient_boosting":
        return GBTClassifier(labelCol=Y, maxIter=settings.boost_rounds, stepSize=settings.boost_step,
                             maxDepth=settings.boost_depth, maxMemoryInMB=settings.tree_memory_mb,
                             seed=settings.seed)
    raise ValueError(f"unknown model {name}")


@dataclass(frozen=True)
class LinearModel:
    """A logistic model: one coefficient for each encoded feature, and the intercept."""

    coefficients: np.ndarray
    intercept: float


@dataclass
class FittedModel:
    name: str
    encoder: FeatureEncoder
    model: object

    def score(self, df: DataFrame, keep: Sequence[str] = (KEY, Y), impute: bool = True) -> DataFrame:
        """Add churn_probability; rows with missing inputs are scored with imputed values."""
        if isinstance(self.model, LinearModel):
            parts = self.encoder.contributions(self.model.coefficients).values()
            margin = reduce(lambda total, part: total + part, parts, F.lit(self.model.intercept))
            rows = df if impute else self.encoder.complete(df)
            return rows.select(*keep, (1 / (1 + F.exp(-margin))).alias("churn_probability"))
        vec = self.encoder.transform(df, keep, impute=impute)
        pred = self.model.transform(vec)
        return pred.select(*keep, vector_to_array("probability")[1].alias("churn_probability"))


def _slopes(rows: DataFrame, encoder: FeatureEncoder, beta: np.ndarray,
            weights: Mapping[int, float]) -> tuple[float, np.ndarray, np.ndarray]:
    """Weighted log loss over ``rows`` at ``beta``, whose last place is the intercept, with its gradient and Hessian."""
    k, encode = len(beta), encoder.matrix()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, gradient, hessian = 0.0, np.zeros(k), np.zeros((k, k))
        for batch in batches:
            y, x = batch.column(Y).to_numpy().astype(float), encode(batch)
            w = np.where(y == 1, weights.get(1, 0.0), weights.get(0, 0.0))
            margin = x @ beta
            p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
            loss += float(w @ (np.logaddexp(0, margin) - y * margin))
            gradient += x.T @ (w * (p - y))
            hessian += x.T @ (x * (w * p * (1 - p))[:, None])
        yield pa.RecordBatch.from_pydict({"sums": [np.concatenate([[loss], gradient, hessian.ravel()]).tobytes()]})

    # One small row of sums for each task.
    total = sum(np.frombuffer(r["sums"]) for r in rows.mapInArrow(add_up, "sums binary").collect())
    return float(total[0]), total[1:k + 1], total[k + 1:].reshape(k, k)


def _fit_logistic(rows: DataFrame, encoder: FeatureEncoder, settings: ModelSettings, balanced: bool) -> LinearModel:
    """Minimise the weighted log loss + |coefficients|^2 / (2c), the intercept being free, by Newton's method.

    ``balanced`` weighs a row n / (2 * size of its class).
    """
    sizes = {int(r[Y]): r["count"] for r in rows.groupBy(Y).count().collect()}
    k, n = len(encoder.names()), sum(sizes.values())
    if not n:
        raise ValueError("no complete training rows")
    if len(sizes) == 1:
        return LinearModel(np.zeros(k), float("inf") if 1 in sizes else float("-inf"))
    weights = {y: n / (2 * size) if balanced else 1.0 for y, size in sizes.items()}
    rows = rows.select(Y, *encoder.numeric, *encoder.booleans, *encoder.categorical)
    penalty = np.append(np.full(k, 1 / settings.c), 0.0)
    beta, step, least = np.zeros(k + 1), np.zeros(k + 1), float("inf")
    for _ in range(settings.max_iter):
        loss, gradient, hessian = _slopes(rows, encoder, beta, weights)
        loss += float(penalty @ beta**2) / 2
        if not np.isfinite(loss):
            raise ValueError("training features must be finite numbers")
        if loss > least * (1 + 1e-12):  # too far: go half of the way back
            step = step / 2
            beta = beta - step
            continue
        least = loss
        step = -np.linalg.solve(hessian + np.diag(penalty), gradient + penalty * beta)
        beta = beta + step
        # The error that is left is about the square of the last step.
        if np.abs(step).max() <= settings.tol ** 0.5:
            break
    return LinearModel(beta[:-1], float(beta[-1]))


def fit_partitions(rows: int, cores: int, side_by_side: int = 1) -> int:
    """One partition for each core that a fit has to itself, or more where they would hold too many rows.

    Every partition sends statistics of every tree node, so more than needed would only add work.
    """
    return max(1, cores // side_by_side, -(-rows // PARTITION_ROWS))


def fit(train: DataFrame, name: str, settings: ModelSettings = DEFAULT_SETTINGS,
        features: dict | None = None, side_by_side: int = 1) -> FittedModel:
    """Fit the encoder and one classifier on the accepted training rows, while ``side_by_side`` fits share the cluster."""
    enc = fit_encoder(train, **(features or {}))
    rows = enc.complete(train).filter(F.col(Y).isNotNull())
    if name in ("logistic", "logistic_balanced"):
        return FittedModel(name, enc, _fit_logistic(rows, enc, settings, name == "logistic_balanced"))
    # The same cluster draws the same bootstrap samples from the same rows.
    cores = train.sparkSession.sparkContext.defaultParallelism
    vec = enc.transform(rows, [Y]).repartition(fit_partitions(rows.count(), cores, side_by_side)).cache()
    model = estimator(name, settings).fit(vec)
    vec.unpersist()
    return FittedModel(name, enc, model)


def coefficients(fitted: FittedModel) -> DataFrame:
    """(feature_name, coefficient) of a logistic model, with the intercept as '(intercept)'."""
    names = fitted.encoder.names()
    coef = fitted.model.coefficients
    rows = list(zip(names, [float(x) for x in coef])) + [("(intercept)", float(fitted.model.intercept))]
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "feature_name string, coefficient double")


# Slowest learners first, so the longest fold fits start before the quick ones fill the pool.
_FIT_COST_ORDER = ("gradient_boosting", "random_forest", "logistic_balanced", "logistic")


def _fit_pool_size(data: DataFrame, settings: ModelSettings) -> int:
    """Concurrent fits: the settings' floor, raised to the cluster's default parallelism."""
    return max(1, settings.parallelism, data.sparkSession.sparkContext.defaultParallelism)


def _fold_scores(data: DataFrame, name: str, k: int, settings: ModelSettings, fold_col: str,
                 features: dict | None, side_by_side: int) -> DataFrame:
    m = fit(data.filter(F.col(fold_col) != k), name, settings, features, side_by_side)
    return m.score(data.filter(F.col(fold_col) == k)).withColumn(fold_col, F.lit(k)).withColumn(
        "model", F.lit(name))


def fold_predictions_all(data: DataFrame, models: Sequence[str], settings: ModelSettings = DEFAULT_SETTINGS,
                         folds: int = 5, fold_col: str = "fold", features: dict | None = None) -> DataFrame:
    """Out-of-fold scores of several models, with a ``model`` column.

    Every (model, fold) fit is an independent set of Spark jobs; all of them are
    submitted to one thread pool so the cluster runs them side by side instead
    of one model after another.
    """
    rank = {n: i for i, n in enumerate(_FIT_COST_ORDER)}
    tasks = sorted(((n, k) for n in models for k in range(folds)), key=lambda t: (rank.get(t[0], 0), t[1]))
    workers = min(len(tasks), _fit_pool_size(data, settings))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        parts = dict(zip(tasks, pool.map(
            lambda t: _fold_scores(data, t[0], t[1], settings, fold_col, features, workers), tasks)))
    out = None
    for n in models:
        for k in range(folds):
            out = parts[(n, k)] if out is None else out.unionByName(parts[(n, k)])
    return out


def fold_predictions(data: DataFrame, name: str, settings: ModelSettings = DEFAULT_SETTINGS,
                     folds: int = 5, fold_col: str = "fold", features: dict | None = None) -> DataFrame:
    """Out-of-fold scores: each fold scored by a model fitted on the other folds (fits run concurrently)."""
    return fold_predictions_all(data, [name], settings, folds, fold_col, features).drop("model")


def cross_validate(data: DataFrame, models: Sequence[str] = C.MODEL_NAMES,
                   settings: ModelSettings = DEFAULT_SETTINGS, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """(summary, predictions): mean and population sd of fold AUC and mean fold average precision per model."""
    preds = fold_predictions_all(data, models, settings, folds).checkpoint(eager=True)
    per_fold = ranking_summary(preds, groups=["model", "fold"])
    summary = per_fold.groupBy("model").agg(
        F.avg("auc").alias("cv_roc_auc"), F.stddev_pop("auc").alias("cv_roc_auc_sd"),
        F.avg("average_precision").alias("cv_pr_auc"))
    return summary, preds


def test_metrics(scored_test: DataFrame, groups: Sequence[str] = ("model",)) -> DataFrame:
    """AUC, average precision, metrics at 0.5 and Brier score of held-out scores."""
    g = list(groups)
    rank = ranking_summary(scored_test, groups=g).select(
        *g, F.col("auc").alias("test_roc_auc"), F.col("average_precision").alias("test_pr_auc"))
    tm = threshold_metrics(scored_test, [0.5], groups=g).select(
        *g, F.col("precision").alias("precision_at_0_5"), F.col("recall").alias("recall_at_0_5"),
        F.col("f1").alias("f1_at_0_5"))
    br = brier_score(scored_test, groups=g).select(*g, "brier")
    return rank.join(tm, g).join(br, g)


def validate_over_time(data: DataFrame, month: str, name: str = "logistic", settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Train on all earlier months and test on each month that has customers, from the second one on.

    The encoding is fitted on the earlier months too, so nothing of the tested
    month or a later one affects its scores. Where the earlier months hold one
    class only, nothing can be learnt and the metrics are null.
    """
    checkpoint_dir(data.sparkSession)
    data = data.checkpoint()
    known = sorted(map(tuple, data.groupBy(month).agg(F.count(F.lit(1)), F.sum(Y)).collect()))  # one row per month

    def tested(k: int) -> DataFrame:
        now, (n, churned) = known[k][0], (sum(m[i] for m in known[:k]) for i in (1, 2))
        test = data.filter(F.col(month) == F.lit(now))
        if 0 < churned < n:
            scored = fit(data.filter(F.col(month) < F.lit(now)), name, settings).score(test)
        else:
            scored = test.select(KEY, Y, F.lit(None).cast("double").alias("churn_probability"))
        return scored.withColumns({month: F.lit(now), "n_train": F.lit(n).cast("long")})

    months = range(1, len(known))
    if not months:
        return data.sparkSession.createDataFrame([], f"{month} date, n_train long, n_test long, churn_rate double, roc_auc double,"
                                                     " average_precision double, brier double")
    with ThreadPoolExecutor(max_workers=settings.parallelism) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(tested, months)).checkpoint()
    sizes = scored.groupBy(month, "n_train").agg(F.count(F.lit(1)).alias("n_test"), F.avg(Y).alias("churn_rate"))
    usable = scored.filter(F.col("churn_probability").isNotNull())
    ranks = ranking_summary(usable, groups=[month]).select(month, F.col("auc").alias("roc_auc"), "average_precision")
    return (sizes.join(ranks, month, "left").join(brier_score(usable, groups=[month]).select(month, "brier"), month, "left")
            .select(month, "n_train", "n_test", "churn_rate", "roc_auc", "average_precision", "brier"))


def permuted_column(df: DataFrame, column: str, seed, key: str = KEY, strata: Sequence[str] = ()) -> DataFrame:
    """Replace ``column`` by a seeded true permutation of itself (within strata), via a position join.

    Only keys and the column's values are put in order; whole rows move once, to their new value.
    """
    strata = list(strata)
    base = hash_positions(df.select(key, *strata), key, f"{seed}-a", strata, "__pa")
    donor = hash_positions(df.select(key, column, *strata), key, f"{seed}-b", strata, "__pb").select(
        *strata, F.col("__pb").alias("__pa"), F.col(column).alias("__donor"))
    # A struct, because null keys are equal inside one. Rows that share a key take one of its new values each.
    owner = F.struct(key, *strata)
    new = base.join(donor, strata + ["__pa"]).groupBy(owner.alias("__owner")).agg(F.collect_list(F.struct("__donor")).alias("__new"))
    turn = F.row_number().over(Window.partitionBy("__owner").orderBy("__owner"))
    rest = [c for c in df.columns if c not in (key, column, *strata)]
    rows = df.select(owner.alias("__owner"), *rest).withColumn("__turn", turn)
    return rows.join(new, "__owner").select("__owner.*", *rest, F.element_at("__new", F.col("__turn"))["__donor"].alias(column))


def _passes(features: Sequence[str], repeats: int, rows: int, most_rows: int) -> list[tuple[list[str], range]]:
    """Features and repeats that are permuted together, so that a pass has about ``most_rows`` rows, or one permutation."""
    fit_in = max(1, most_rows // max(1, rows))
    if fit_in >= repeats:
        step = fit_in // max(1, repeats)
        return [(list(features[i:i + step]), range(repeats)) for i in range(0, len(features), step)]
    return [([f], range(i, min(repeats, i + fit_in))) for f in features for i in range(0, repeats, fit_in)]


def permutation_importance(fitted: FittedModel, test: DataFrame, repeats: int = 10, seed=C.SEED,
                           key: str = KEY, most_rows: int = 100_000_000) -> DataFrame:
    """(feature, importance_mean, importance_sd, repeats): the drop in AUC when one feature's values change places.

    For logistic models: a feature adds its own part to a row's margin, so each
    variant needs the rest of the margin and another row's part, two numbers
    instead of a copy of the row. Every feature and repeat has its own seeded
    permutation of all test rows. Margins are rounded to nine decimals, so
    that equal rows stay tied. Permutations are made in passes of about
    ``most_rows`` rows, and a pass frees its disk before the next one.
    """
    spark = test.sparkSession
    parts = fitted.encoder.contributions(fitted.model.coefficients)
    names = {f: f"__part{i}" for i, f in enumerate(parts)}
    margin = reduce(lambda total, name: total + F.col(name), names.values(), F.lit(0.0))
    aucs = []
    with round_tables(spark) as store:
        rows = store(hash_positions(test.select(key, Y, *[p.alias(names[f]) for f, p in parts.items()]), key, f"{seed}-donor", [],
                                    "__pos").withColumn("__margin", margin))
        base = ranking_summary(rows.select(Y, F.round("__margin", 9).alias("churn_probability"))).first()["auc"]
        for features, turns in _passes(list(parts), repeats, rows.count(), most_rows):
            pairs = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(names[f]).alias("part")) for f in features]))
            donors = rows.select("__pos", pairs).withColumnRenamed("part", "__other")
            variants = (rows.select(key, Y, "__margin", pairs)
                        .select(key, Y, "feature", (F.col("__margin") - F.col("part")).alias("__rest"),
                                F.explode(F.array(*[F.lit(r) for r in turns])).alias("repeat"))
                        .withColumn("__id", F.concat_ws(":", "feature", F.col("repeat").cast("string"), key)).drop(key))
            placed = hash_positions(variants, "__id", f"{seed}-perm", ["feature", "repeat"], "__pos", prefix_chars=2)
            with round_tables(spark) as store_pass, freeing_shuffles(spark):
                swapped = store_pass(placed.join(donors, ["feature", "__pos"]).select(
                    "feature", "repeat", Y, F.round(F.col("__rest") + F.col("__other"), 9).alias("churn_probability")))
                aucs += ranking_summary(swapped, groups=["feature", "repeat"]).select("feature", "repeat", "auc").collect()
    return spark.createDataFrame(aucs, "feature string, repeat int, auc double").groupBy("feature").agg(
        (F.lit(base) - F.avg("auc")).alias("importance_mean"),
        F.stddev_pop("auc").alias("importance_sd"), F.count(F.lit(1)).alias("repeats"))
