"""Modelling jobs: splits, features, model fits, cross-validation, leakage controls and the scoring job.

Every job derives its rows from the staged table. The stratified split is
stored once per job as Parquet, and so are folds and permuted labels: the steps of
a fit read them several times, each only the columns that it needs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens import config as C
from churnlens.operators import campaign as K
from churnlens.operators import models as Mo
from churnlens.operators.evaluation import ranking_summary, single_feature_auc
from churnlens.operators.features import fit_encoder
from churnlens.operators.sampling import feature_overlap as _feature_overlap
from churnlens.operators.sampling import split_id_overlap as _split_id_overlap
from churnlens.operators.sampling import stratified_folds as _folds
from churnlens.operators.sampling import stratified_split as _split
from churnlens.operators.scoring import risk_band
from churnlens.plans.common import staged, with_staged
from churnlens.session import checkpoint_dir, run_dir, stored


def _split_rows(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_dir(spark)
    return stored(_split(staged(spark, folder)), "splits")


def _train_test(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    s = _split_rows(spark, folder)
    return s.filter(F.col("split") == "train"), s.filter(F.col("split") == "test")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Stratified 75/25 train/test assignment, seed 42."""
    return _split(staged(spark, folder)).select("customer_id", "churned", "split")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five stratified folds over the training customers."""
    split = _split(staged(spark, folder).select("customer_id", "churned"))
    return _folds(split.filter(F.col("split") == "train").drop("split"))


def split_id_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids present in both train and test (must be 0)."""
    return _split_id_overlap(_split(staged(spark, folder)))


def feature_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Test customers whose feature tuple equals some training customer's."""
    return _feature_overlap(_split(staged(spark, folder)))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 raw features encoded, one row per (customer, encoded feature)."""
    st = staged(spark, folder)
    return fit_encoder(st).long(st)


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the L2 logistic regression (C = 1) fitted on the training rows."""
    train, _ = _train_test(spark, folder)
    return Mo.coefficients(Mo.fit(train, "logistic"))


def fit_logistic_balanced(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the class-weighted logistic regression."""
    train, _ = _train_test(spark, folder)
    return Mo.coefficients(Mo.fit(train, "logistic_balanced"))


def _importances(name: str, spark: SparkSession, folder: str, settings=Mo.DEFAULT_SETTINGS) -> DataFrame:
    train, test = _train_test(spark, folder)
    m = Mo.fit(train, name, settings)
    auc = ranking_summary(m.score(test)).first()["auc"]
    rows = [(n, float(v)) for n, v in zip(m.encoder.names(), m.model.featureImportances.toArray())]
    out = spark.createDataFrame(rows, "feature_name string, importance double")
    return out.withColumn("test_auc", F.lit(auc).cast("double"))


def fit_random_forest(spark: SparkSession, folder: str, settings=Mo.DEFAULT_SETTINGS) -> DataFrame:
    """Random forest (500 trees, min 5 rows per leaf, sqrt features): importances and test AUC."""
    return _importances("random_forest", spark, folder, settings)


def fit_gradient_boosting(spark: SparkSession, folder: str, settings=Mo.DEFAULT_SETTINGS) -> DataFrame:
    """Gradient-boosted trees (300 rounds, step 0.05): importances and test AUC."""
    return _importances("gradient_boosting", spark, folder, settings)


def _cv(train: DataFrame, settings=Mo.DEFAULT_SETTINGS):
    return Mo.cross_validate(stored(_folds(train), "folds"), C.MODEL_NAMES, settings)


def cross_validate(spark: SparkSession, folder: str, settings=Mo.DEFAULT_SETTINGS) -> DataFrame:
    """Five-fold cross-validated AUC (mean, population sd) and average precision per model."""
    train, _ = _train_test(spark, folder)
    summary, _ = _cv(train, settings)
    return summary


def _comparison(train: DataFrame, test: DataFrame, settings=Mo.DEFAULT_SETTINGS):
    # The full-training fits run side by side with the fold fits of cross-validation.
    with ThreadPoolExecutor(max_workers=len(C.MODEL_NAMES)) as pool:
        full = pool.map(lambda name: Mo.fit(train, name, settings, side_by_side=2 * len(C.MODEL_NAMES)), C.MODEL_NAMES)
        summary, preds = _cv(train, settings)
        fitted = list(full)
    scored = None
    for m in fitted:
        s = m.score(test).withColumn("model", F.lit(m.name))
        scored = s if scored is None else scored.unionByName(s)
    metrics = Mo.test_metrics(scored.checkpoint(eager=True))
    out = summary.join(metrics, "model")
    eligible = F.col("model").isin(list(C.SELECTABLE_MODELS))
    w = Window.orderBy(F.desc(F.when(eligible, F.col("cv_roc_auc"))), "model")
    out = out.withColumn("selected", eligible & (F.row_number().over(w) == 1))
    return out.select("model", "cv_roc_auc", "cv_roc_auc_sd", "cv_pr_auc", "test_roc_auc", "test_pr_auc",
                      "precision_at_0_5", "recall_at_0_5", "f1_at_0_5", "brier", "selected"), preds


def model_comparison(spark: SparkSession, folder: str, settings=Mo.DEFAULT_SETTINGS) -> DataFrame:
    """Cross-validation and test metrics per model and the selected model; written as a table."""
    train, test = _train_test(spark, folder)
    table, _ = _comparison(train, test, settings)
    path = run_dir(spark, "model_comparison")
    table.write.parquet(path)
    return spark.read.parquet(path)


def oof_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold logistic scores for every staged customer with five fresh folds."""
    checkpoint_dir(spark)
    data = stored(_folds(staged(spark, folder), salt="oof"), "folds")
    preds = Mo.fold_predictions(data, "logistic")
    return preds.select("customer_id", F.col("fold").cast("int"), "churn_probability")


def odds_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """exp(coefficient) per encoded feature, with the five largest and smallest marked."""
    coef = fit_logistic(spark, folder).filter(F.col("feature_name") != "(intercept)")
    o = coef.select("feature_name", F.exp("coefficient").alias("odds_ratio"))
    top = F.row_number().over(Window.orderBy(F.desc("odds_ratio"), "feature_name"))
    bottom = F.row_number().over(Window.orderBy(F.asc("odds_ratio"), "feature_name"))
    return o.select("feature_name", "odds_ratio",
                    F.when(top <= 5, F.lit("top")).when(bottom <= 5, F.lit("bottom")).alias("extreme"))


def shuffled_auc(train: DataFrame, test: DataFrame, seed=C.SEED) -> float:
    """Test AUC of a logistic model trained on labels permuted among the training rows."""
    shuffled = stored(Mo.permuted_column(train.select("customer_id", "churned", *C.MODEL_FEATURES), "churned", f"{seed}-labels"),
                      "permuted_labels")
    m = Mo.fit(shuffled, "logistic")
    return ranking_summary(m.score(test)).first()["auc"]


def shuffled_label_control(spark: SparkSession, folder: str) -> DataFrame:
    """Leakage control: AUC after training on permuted labels (expected near 0.5)."""
    train, test = _train_test(spark, folder)
    return spark.createDataFrame([(shuffled_auc(train, test),)], "shuffled_auc double")


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Test AUC of the logistic model with and without total_charges."""
    train, test = _train_test(spark, folder)
    full = Mo.fit(train, "logistic")
    reduced = Mo.fit(train, "logistic", features={
        "numeric": tuple(c for c in C.NUMERIC_FEATURES if c != "total_charges")})
    a = ranking_summary(full.score(test)).first()["auc"]
    b = ranking_summary(reduced.score(test)).first()["auc"]
    return spark.createDataFrame([("all", a), ("without_total_charges", b)], "variant string, test_auc double")


def _leakage(spark: SparkSession, split: DataFrame, st: DataFrame,
             shuffle_limit: float = 0.06, single_limit: float = 0.95) -> DataFrame:
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    ids = _split_id_overlap(split).first()["overlap"]
    fo = _feature_overlap(split).first()["overlapping"]
    sh = shuffled_auc(train, test)
    best = single_feature_auc(st, C.NUMERIC_FEATURES).agg(F.max("strength")).first()[0]
    rows = [("id_overlap", float(ids), ids == 0), ("feature_overlap", float(fo), True),
            ("shuffled_auc", float(sh), abs(sh - 0.5) < shuffle_limit),
            ("best_single_feature_auc", float(best), best < single_limit)]
    out = spark.createDataFrame(rows, "check string, value double, passed boolean")
    return out.withColumn("all_passed", F.lit(all(r[2] for r in rows)))


def leakage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Key overlap, feature overlap, shuffled-label AUC and best single-feature AUC against limits."""
    split = _split_rows(spark, folder)
    return _leakage(spark, split, staged(spark, folder))


def permutation_importance(spark: SparkSession, folder: str, repeats: int = 10) -> DataFrame:
    """Mean drop in the logistic model's test AUC when each raw feature is permuted among test rows, over seeded repeats."""
    train, test = _train_test(spark, folder)
    return Mo.permutation_importance(Mo.fit(train, "logistic"), test, repeats)


def model_build(spark: SparkSession, folder: str, settings=Mo.DEFAULT_SETTINGS) -> DataFrame:
    """Whole modelling job: compare, select, score everyone out-of-fold, choose a threshold, publish.

    Writes the comparison table and the score table under the output folder,
    registers the scores as the SQL view ``model_scores``, and fails if a
    leakage check does not pass.
    """
    st = staged(spark, folder)
    split = _split_rows(spark, folder)
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    leak = _leakage(spark, split, st)
    if not leak.first()["all_passed"]:
        raise RuntimeError("leakage checks failed: " + str([r.asDict() for r in leak.collect()]))
    table, cv_preds = _comparison(train, test, settings)
    path = run_dir(spark, "model_comparison")
    table.write.parquet(path)
    chosen = spark.read.parquet(path).filter("selected").first()["model"]
    train_oof = (cv_preds.filter(F.col("model") == chosen)
                 .join(st.select("customer_id", "monthly_charges"), "customer_id"))
    threshold = K.best_threshold(K.threshold_curve(train_oof)).first()["threshold"]
    data = stored(_folds(st, salt="oof"), "folds")
    preds = Mo.fold_predictions(data, chosen, settings)
    p = F.col("churn_probability")
    scores = preds.select("customer_id", F.col("churned").cast("int"), F.bround(p, 5).alias("churn_probability"),
                          risk_band(p).alias("risk_band"), (p >= F.lit(threshold)).alias("targeted"),
                          F.lit(chosen).alias("model_name"))
    path = run_dir(spark, "model_scores")
    scores.write.parquet(path)
    result = spark.read.parquet(path)
    result.createOrReplaceTempView("model_scores")
    return result


# ---------------------------------------------------------------------------
# DuckDB reference SQL for the split jobs. md5 gives the same hex digest in both engines,
# so the seeded order, and therefore the membership, is reproduced exactly.

def split_sql(source: str) -> str:
    """CTEs ending in ``split``: the seeded stratified 75/25 split of ``source`` (customer_id, churned, ...)."""
    return f""",
c AS (SELECT churned, COUNT(*) AS nc FROM {source} GROUP BY churned),
t AS (SELECT churned, nc, SUM(nc) OVER () AS n, ceil(SUM(nc) OVER () * 0.25) AS tt FROM c),
f AS (SELECT churned, floor(tt * nc / n) AS fl, tt * nc / n - floor(tt * nc / n) AS rem, tt FROM t),
r AS (SELECT churned, fl, tt - SUM(fl) OVER () AS short,
             ROW_NUMBER() OVER (ORDER BY rem DESC, churned) AS rk FROM f),
quota AS (SELECT churned, fl + CASE WHEN rk <= short THEN 1 ELSE 0 END AS quota FROM r),
o AS (SELECT s.*, ROW_NUMBER() OVER (PARTITION BY churned ORDER BY md5('42:' || customer_id), customer_id) - 1
             AS pos FROM {source} s),
split AS (SELECT o.*, CASE WHEN pos < quota THEN 'test' ELSE 'train' END AS split FROM o JOIN quota USING (churned))"""


_SPLIT_BODY = split_sql("staged")

STRATIFIED_SPLIT_SQL = with_staged(_SPLIT_BODY + "\nSELECT customer_id, churned, split FROM split")

STRATIFIED_FOLDS_SQL = with_staged(_SPLIT_BODY + """,
tr AS (SELECT customer_id, churned, ROW_NUMBER() OVER (PARTITION BY churned
         ORDER BY md5('42-folds:' || customer_id), customer_id) - 1 AS p FROM split WHERE split = 'train')
SELECT customer_id, churned, CAST(p % 5 AS INTEGER) AS fold FROM tr""")

SPLIT_ID_OVERLAP_SQL = with_staged(_SPLIT_BODY + """
SELECT COUNT(*) AS overlap FROM (SELECT customer_id FROM split WHERE split = 'train'
                                 INTERSECT SELECT customer_id FROM split WHERE split = 'test')""")

_SAME = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in C.MODEL_FEATURES)

FEATURE_OVERLAP_SQL = with_staged(_SPLIT_BODY + f"""
SELECT COUNT(*) AS test_rows,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM split b WHERE b.split = 'train' AND {_SAME})) AS overlapping
FROM split a WHERE a.split = 'test'""")
