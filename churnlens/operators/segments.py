"""Segment measures: headline KPIs, per-dimension churn, cohorts, pivots and rankings.

All per-dimension tables come from one scan: the customer rows are stacked
into (dimension, segment) pairs with a single ``explode`` and aggregated in the
same stage, so the shuffle carries one partial row per segment per task rather
than ten union branches re-reading the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens import config as C
from churnlens.functions.numeric import bool_text, money_sum, ratio
from churnlens.functions.stats import wilson_bounds
from churnlens.operators.ordering import tile_parts

Y, M = "churned", "monthly_charges"


def segment_text(df: DataFrame, dim: str, booleans: str = "yes_no") -> Column:
    """Text of one dimension's segment; booleans render as Yes/No or True/False, nulls stay null."""
    if dim == "senior_citizen":
        return bool_text("is_senior", "Yes", "No")
    dtype = dict(df.dtypes).get(dim)
    if dtype == "boolean":
        return bool_text(dim, "Yes", "No") if booleans == "yes_no" else bool_text(dim)
    return F.col(dim).cast("string")


def stack_dimensions(df: DataFrame, dims: Sequence[str] = C.SQL_DIMENSIONS,
                     keep: Sequence[str] = ("customer_id", Y, M),
                     booleans: str = "yes_no") -> DataFrame:
    """One row per customer per dimension: (keep..., dimension, segment)."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"),
                               segment_text(df, d, booleans).alias("segment")) for d in dims])
    return df.select(*keep, F.explode(pairs).alias("__p")).select(
        *keep, "__p.dimension", "__p.segment")


def _measures(y: str = Y, m: str = M) -> list[Column]:
    return [F.count(F.lit(1)).alias("customers"),
            F.sum(y).cast("long").alias("churned"),
            money_sum(m).alias("mrr"),
            money_sum(F.when(F.col(y) == 1, F.col(m)).otherwise(0)).alias("mrr_lost")]


def churn_by_segment(staged: DataFrame, dims: Sequence[str] = C.SQL_DIMENSIONS) -> DataFrame:
    """Per (dimension, segment): size, churn, revenue, share of the dimension's loss and rate rank."""
    long = stack_dimensions(staged, dims, keep=(Y, M))
    agg = long.groupBy("dimension", "segment").agg(*_measures())
    w = Window.partitionBy("dimension")
    return agg.select(
        "dimension", "segment", "customers", "churned",
        ratio("churned", "customers").alias("churn_rate"), "mrr", "mrr_lost",
        ratio(F.col("mrr_lost"), F.sum("mrr_lost").over(w)).alias("share_of_mrr_lost"),
        F.rank().over(w.orderBy(F.desc(ratio("churned", "customers")))).cast("int")
        .alias("rank_in_dimension"))


def segment_wilson(staged: DataFrame, dims: Sequence[str] = C.INTERVAL_DIMENSIONS,
                   z: float = C.Z95) -> DataFrame:
    """Per (dimension, segment): churn rate with a Wilson interval; booleans read True/False."""
    long = stack_dimensions(staged, dims, keep=(Y, M), booleans="true_false")
    agg = long.groupBy("dimension", "segment").agg(*_measures())
    lo, hi = wilson_bounds(F.col("churned"), F.col("customers"), z)
    return agg.select("segment", "customers", "churned", "mrr", "mrr_lost",
                      ratio("churned", "customers").alias("churn_rate"),
                      lo.alias("ci_low"), hi.alias("ci_high"), "dimension")


DEFAULT_PAIRS = (("contract", "Month-to-month", "Two year"),
                 ("internet_service", "Fiber optic", "DSL"),
                 ("payment_method", "Electronic check", "Mailed check"),
                 ("tenure_band", "00-12 months", "49-72 months"))


def segment_contrasts(segments: DataFrame, pairs=DEFAULT_PAIRS) -> DataFrame:
    """Rate ratio between named segment pairs and the first segment's shares of customers and loss."""
    spark = segments.sparkSession
    pair_df = spark.createDataFrame(list(pairs), "dimension string, segment_a string, segment_b string")
    totals = (segments.filter(F.col("dimension") == pairs[0][0])
              .agg(F.sum("customers").alias("all_customers"), F.sum("mrr_lost").alias("all_lost")))
    a = segments.select("dimension", F.col("segment").alias("segment_a"),
                        F.col("churn_rate").alias("rate_a"), F.col("customers").alias("cust_a"),
                        F.col("mrr_lost").alias("lost_a"))
    b = segments.select("dimension", F.col("segment").alias("segment_b"),
                        F.col("churn_rate").alias("rate_b"))
    out = (pair_df.join(a, ["dimension", "segment_a"], "left")
           .join(b, ["dimension", "segment_b"], "left").crossJoin(totals))
    return out.select(
        "dimension", "segment_a", "segment_b", "rate_a", "rate_b",
        ratio("rate_a", "rate_b").alias("rate_ratio"),
        ratio("cust_a", "all_customers").alias("share_customers_a"),
        ratio("lost_a", "all_lost").alias("share_mrr_lost_a"))


def headline_kpis(staged: DataFrame) -> DataFrame:
    """One row of headline churn and revenue measures."""
    agg = staged.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(Y).cast("long").alias("churned"),
        money_sum(M).alias("mrr_total"),
        money_sum(F.when(F.col(Y) == 1, F.col(M)).otherwise(0)).alias("mrr_lost"),
        F.avg(M).alias("avg_monthly_charges"),
        F.avg(F.when(F.col(Y) == 1, F.col(M))).alias("avg_charges_churned"),
        F.avg(F.when(F.col(Y) == 0, F.col(M))).alias("avg_charges_retained"),
        F.avg("tenure_months").alias("avg_tenure"))
    return agg.select(
        "customers", "churned", ratio("churned", "customers").alias("churn_rate"),
        "mrr_total", "mrr_lost", (F.col("mrr_lost") * 12).alias("annual_revenue_lost"),
        ratio("mrr_lost", "mrr_total").alias("mrr_lost_share"),
        "avg_monthly_charges", "avg_charges_churned", "avg_charges_retained", "avg_tenure")


def profile_vs_rest(staged: DataFrame, predicate: Column | None = None,
                    name: str = "Month-to-month, fiber, first year",
                    rest: str = "Everyone else") -> DataFrame:
    """A rule-defined cohort against everyone else (a null predicate counts as not in the cohort)."""
    if predicate is None:
        predicate = ((F.col("contract") == "Month-to-month")
                     & (F.col("internet_service") == "Fiber optic")
                     & (F.col("tenure_months") <= 12))
    tagged = staged.select(
        F.when(F.coalesce(predicate, F.lit(False)), F.lit(name)).otherwise(F.lit(rest)).alias("profile"),
        Y, M)
    agg = tagged.groupBy("profile").agg(
        F.count(F.lit(1)).alias("customers"), F.sum(Y).alias("__c"),
        money_sum(F.when(F.col(Y) == 1, F.col(M)).otherwise(0)).alias("mrr_lost"))
    shells = tagged.sparkSession.createDataFrame([(name,), (rest,)], "profile string")
    w = Window.partitionBy()
    full = shells.join(agg, "profile", "left").fillna({"customers": 0, "mrr_lost": 0.0})
    return full.select(
        "profile", F.col("customers").cast("long"), ratio("__c", "customers").alias("churn_rate"),
        "mrr_lost",
        ratio(F.col("customers"), F.sum("customers").over(w)).alias("share_customers"),
        ratio(F.col("mrr_lost"), F.sum("mrr_lost").over(w)).alias("share_mrr_lost"))


def outcome_histogram(staged: DataFrame, specs=None) -> DataFrame:
    """Counts by (variable, churned, bin) with fixed edges; bins are [lo, hi) except the last, [lo, hi]."""
    if specs is None:
        specs = (("tenure_months", 0.0, 72.0, 24), ("monthly_charges", 15.0, 120.0, 21))
    spark = staged.sparkSession
    parts = []
    for var, lo, hi, nbins in specs:
        width = (hi - lo) / nbins
        x = F.col(var).cast("double")
        idx = F.least(F.floor((x - lo) / width), F.lit(nbins - 1)).cast("int")
        parts.append(staged.filter((x >= lo) & (x <= hi))
                     .select(F.lit(var).alias("variable"), F.col(Y).alias("churned"), idx.alias("bin")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = rows.groupBy("variable", "churned", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid_rows = []
    for var, lo, hi, nbins in specs:
        width = (hi - lo) / nbins
        for y in (0, 1):
            for b in range(nbins):
                grid_rows.append((var, y, b, lo + b * width, lo + (b + 1) * width))
    grid = spark.createDataFrame(
        grid_rows, "variable string, churned int, bin int, bin_low double, bin_high double")
    return (grid.join(counts, ["variable", "churned", "bin"], "left")
            .select("variable", F.col("churned").cast("int"), "bin_low", "bin_high",
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def cohort_rates(staged: DataFrame) -> DataFrame:
    """Churn by add-on count plus two named add-on cohorts."""
    by_count = staged.groupBy("n_addons").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(Y).alias("churn_rate")).filter(
        F.col("n_addons").isNotNull()).select(
        F.concat(F.lit("addons="), F.col("n_addons").cast("string")).alias("cohort"),
        "customers", "churn_rate")
    named = staged.agg(
        F.count_if((F.col("internet_service") != "No") & (F.col("n_addons") == 0)).alias("a_n"),
        F.avg(F.when((F.col("internet_service") != "No") & (F.col("n_addons") == 0), F.col(Y))).alias("a_r"),
        F.count_if(F.col("n_addons") >= 5).alias("b_n"),
        F.avg(F.when(F.col("n_addons") >= 5, F.col(Y))).alias("b_r"))
    named = named.select(F.inline(F.array(
        F.struct(F.lit("internet_no_addons").alias("cohort"), F.col("a_n").alias("customers"),
                 F.col("a_r").alias("churn_rate")),
        F.struct(F.lit("five_plus_addons").alias("cohort"), F.col("b_n").alias("customers"),
                 F.col("b_r").alias("churn_rate")))))
    return by_count.unionByName(named).select(
        "cohort", F.col("customers").cast("long"), F.col("churn_rate").cast("double"))


def rate_pivot(staged: DataFrame, min_n: int = 10) -> DataFrame:
    """Contract x internet churn-rate matrix; cells under ``min_n`` customers are null."""
    columns = (("Fiber optic", "fiber_optic"), ("DSL", "dsl"), ("No", "no_internet"))
    aggs = []
    for value, name in columns:
        hit = F.col("internet_service") == value
        n = F.count_if(hit)
        aggs.append(F.when(n >= min_n, F.avg(F.when(hit, F.col(Y)).cast("double"))).alias(name))
    return staged.groupBy("contract").agg(*aggs)


def outcome_profile(staged: DataFrame) -> DataFrame:
    """Churned against retained: size, mean and exact median tenure and charge, first-year share, lifetime revenue."""
    from churnlens.operators.quantiles import exact_quantiles
    base = staged.groupBy(Y).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("tenure_months").alias("avg_tenure"),
        F.avg(M).alias("avg_monthly_charges"),
        ratio(F.count_if(F.col("tenure_months") <= 12), F.count("tenure_months")).alias("share_first_year"),
        money_sum("total_charges").alias("lifetime_revenue"))
    med = exact_quantiles(staged, ["tenure_months", M], [0.5], groups=[Y])
    med = med.groupBy(Y).pivot("variable", ["tenure_months", M]).agg(F.first("value"))
    return (base.join(med, Y, "left").filter(F.col(Y).isNotNull()).select(
        F.col(Y).cast("int").alias("churned"), F.col("customers").cast("long"), "avg_tenure",
        F.col("tenure_months").alias("median_tenure"), "avg_monthly_charges",
        F.col(M).alias("median_monthly_charges"), "share_first_year", "lifetime_revenue"))


def revenue_pareto(staged: DataFrame, dims: Sequence[str] = ("contract", "internet_service", "tenure_band")
                   ) -> DataFrame:
    """Three-way segments ranked by MRR lost with the running share of total loss.

    The ranking window runs over the aggregated segments, whose count is
    bounded by the product of the dimensions' levels, not by customers.
    """
    agg = staged.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(Y).cast("long").alias("churned"),
        money_sum(F.when(F.col(Y) == 1, F.col(M))).alias("mrr_lost"),
        money_sum(F.when(F.col(Y) == 0, F.col(M))).alias("mrr_active"))
    agg = agg.fillna({"mrr_lost": 0.0, "mrr_active": 0.0})
    order = [F.desc("mrr_lost")] + [F.asc_nulls_first(d) for d in dims]
    w = Window.orderBy(*order)
    return agg.select(
        *dims, "customers", "churned", ratio("churned", "customers").alias("churn_rate"),
        "mrr_lost", "mrr_active", F.row_number().over(w).cast("int").alias("loss_rank"),
        ratio(F.sum("mrr_lost").over(w.rowsBetween(Window.unboundedPreceding, 0)),
              F.sum("mrr_lost").over(Window.partitionBy())).alias("cumulative_share_of_loss"))


def revenue_top_segments(pareto: DataFrame, k: int = 10,
                         dims: Sequence[str] = ("contract", "internet_service", "tenure_band")) -> DataFrame:
    """The ``k`` segments losing most revenue, labelled, with the top three's share of loss."""
    top = pareto.filter(F.col("loss_rank") <= k)
    top3 = top.filter(F.col("loss_rank") <= 3).agg(
        F.max_by("cumulative_share_of_loss", "loss_rank").alias("top3_share"))
    return top.crossJoin(top3).select(
        "loss_rank", F.concat_ws(" / ", *[F.col(d) for d in dims]).alias("label"),
        "customers", "churn_rate", "mrr_lost", "cumulative_share_of_loss", "top3_share")


def charge_deciles(staged: DataFrame, value: str = M, key: str = "customer_id",
                   tiles: int = 10) -> DataFrame:
    """SQL NTILE over (value nulls first, key): the first n mod tiles tiles get one extra row."""
    def tile(i: Column, n: Column) -> Column:
        q = F.floor(n / tiles)
        larger = n - q * tiles
        edge = larger * (q + 1)
        return F.when(i < edge, F.floor(i / (q + 1)) + 1).otherwise(
            larger + F.floor((i - edge) / F.greatest(q, F.lit(1))) + 1).cast("int")

    parts = tile_parts(staged.select(key, value, Y), value, key, tile, [
        F.sum(Y).alias("churned"), F.count(Y).alias("labelled"),
        F.sum(F.when(F.col(Y) == 1, F.round(F.col(value) * 100).cast("long"))).alias("lost_cents")])
    return parts.groupBy(F.col("tile").alias("charge_decile")).agg(
        F.sum("rows").alias("customers"), F.min(value).alias("min_charge"), F.max(value).alias("max_charge"),
        ratio(F.sum("churned"), F.sum("labelled")).alias("churn_rate"),
        (F.coalesce(F.sum("lost_cents"), F.lit(0)) / 100.0).alias("mrr_lost"))


def slice_measures(scored: DataFrame, filters: Mapping[str, str] | None = None,
                   threshold: float = C.TARGET_THRESHOLD, z: float = C.Z95) -> DataFrame:
    """Dashboard measures under a slice; ratios and means are null on an empty slice."""
    from churnlens.operators.cleaning import slice_customers
    s = slice_customers(scored, filters)
    p = F.col("churn_probability")
    agg = s.agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum(Y), F.lit(0)).cast("long").alias("churned"),
        F.coalesce(money_sum(M), F.lit(0.0)).alias("mrr"),
        F.coalesce(money_sum(F.when(F.col(Y) == 1, F.col(M))), F.lit(0.0)).alias("mrr_lost"),
        F.avg(F.when(F.col(Y) == 1, F.col("tenure_months"))).alias("avg_tenure_churned"),
        F.avg(p).alias("avg_probability"),
        F.sum(p * F.col(M)).alias("expected_mrr_at_risk"),
        F.count_if(p >= threshold).alias("targeted"))
    lo, hi = wilson_bounds(F.col("churned"), F.col("customers"), z)
    return agg.select(
        "customers", "churned", ratio("churned", "customers").alias("churn_rate"),
        lo.alias("ci_low"), hi.alias("ci_high"), "mrr", "mrr_lost",
        (F.col("mrr_lost") * 12).alias("annual_loss"), ratio("mrr_lost", "mrr").alias("lost_share"),
        "avg_tenure_churned", "avg_probability", "expected_mrr_at_risk",
        F.col("targeted").cast("long"))


def segment_drilldown(scored: DataFrame, dimension: str = "contract",
                      filters: Mapping[str, str] | None = None, min_n: int = 30,
                      z: float = C.Z95) -> DataFrame:
    """Under a slice, churn, revenue and expected risk by one dimension, hiding small segments."""
    from churnlens.operators.cleaning import slice_customers
    s = slice_customers(scored, filters)
    p = F.col("churn_probability")
    agg = s.groupBy(segment_text(s, dimension).alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(Y).cast("long").alias("churned"),
        money_sum(M).alias("mrr"), money_sum(F.when(F.col(Y) == 1, F.col(M))).alias("mrr_lost"),
        F.sum(p * F.col(M)).alias("expected_mrr_at_risk")).filter(F.col("customers") >= min_n)
    lo, hi = wilson_bounds(F.col("churned"), F.col("customers"), z)
    return agg.select("segment", "customers", "churned", ratio("churned", "customers").alias("churn_rate"),
                      lo.alias("ci_low"), hi.alias("ci_high"), F.coalesce("mrr", F.lit(0.0)).alias("mrr"),
                      F.coalesce("mrr_lost", F.lit(0.0)).alias("mrr_lost"), "expected_mrr_at_risk")


def risk_band_summary(scored: DataFrame) -> DataFrame:
    """Per risk band: size, actual rate, mean score, MRR, expected MRR at risk and shares."""
    p = F.col("churn_probability")
    agg = scored.groupBy("risk_band").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(Y).alias("actual_churn_rate"),
        F.avg(p).alias("avg_probability"), money_sum(M).alias("mrr"),
        F.sum(p * F.col(M)).alias("expected_mrr_at_risk"))
    w = Window.partitionBy()
    return agg.select(
        "risk_band", "customers", "actual_churn_rate", "avg_probability", "mrr", "expected_mrr_at_risk",
        ratio(F.col("customers"), F.sum("customers").over(w)).alias("share_customers"),
        ratio(F.col("expected_mrr_at_risk"), F.sum("expected_mrr_at_risk").over(w))
        .alias("share_expected_risk"))


def call_list(scored: DataFrame, k: int = 50, filters: Mapping[str, str] | None = None) -> DataFrame:
    """The ``k`` highest-risk customers who have not churned (a top-k report: the limit is the feature)."""
    from churnlens.operators.cleaning import slice_customers
    s = slice_customers(scored, filters).filter(F.col(Y) == 0)
    top = s.orderBy(F.desc("churn_probability"), F.asc("customer_id")).limit(k)
    w = Window.orderBy(F.desc("churn_probability"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "churn_probability",
                      "contract", "monthly_charges", "tenure_months")
