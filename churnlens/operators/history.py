"""What repeated extracts say about time: each customer's versions, and the monthly trend of churn.

An extract repeats customers, so a record stands for a customer at the moment it
was extracted. One key, such as a test account, may hold a large share of all
records; its history is therefore worked out day by day, and only one row for
each customer and day has to meet in a task to connect the days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.numeric import money_sum, ratio
from churnlens.functions.stats import wilson_bounds

TRACKED = ("contract", "monthly_charges", "churned")


def customer_history(typed: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """One row per version of a customer: the period in which the tracked columns kept their values.

    Of records with the same customer_id and extracted_at one counts: that with
    the greatest source_file, then the greatest monthly_charges, churned and
    contract. A value that returns later starts a new version; the last one has
    no end. `records` is the number of counted records in the period.
    """
    order = ["source_file", *reversed(tracked[1:-1]), tracked[-1], tracked[0]]
    counted = typed.groupBy("customer_id", "extracted_at").agg(F.max(F.struct(*order)).alias("r")).select(
        "customer_id", F.to_date("extracted_at").alias("day"), F.col("extracted_at").alias("at"),
        F.struct(*[F.col(f"r.{c}") for c in tracked]).alias("now"))

    days = Window.partitionBy("customer_id").orderBy("day")
    later = days.rowsBetween(1, Window.unboundedFollowing)
    inside = Window.partitionBy("customer_id", "day").orderBy("at")
    last = counted.groupBy("customer_id", "day").agg(F.max_by("now", "at").alias("last"))
    before = last.select("customer_id", "day", F.lag("last").over(days).alias("before"))
    marked = (counted.join(before, ["customer_id", "day"])
              .withColumn("changed", ~F.col("now").eqNullSafe(F.coalesce(F.lag("now").over(inside), "before")))
              .withColumn("nth", F.row_number().over(inside)).drop("before"))

    start = F.struct("at", "nth")
    by_day = marked.groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("changed").alias("starts"), F.min(F.when(F.col("changed"), start)).alias("first"))
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    by_day = by_day.withColumn("records_before", F.coalesce(F.sum("records").over(earlier), F.lit(0)))
    following = F.when(F.col("first").isNotNull(), F.struct(
        F.col("first.at").alias("at"), (F.col("records_before") + F.col("first.nth")).alias("nth")))
    by_day = by_day.select(
        "customer_id", "day", "records_before", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("starts_before"),
        F.first(following, ignorenulls=True).over(later).alias("following"),
        F.sum("records").over(Window.partitionBy("customer_id")).alias("all_records"))

    starts = marked.where("changed").join(by_day, ["customer_id", "day"]).withColumn("nth", F.col("nth") + F.col("records_before"))
    end = F.coalesce(F.lead(start).over(inside), "following")
    return (starts.withColumn("end", end).withColumn("version", (F.col("starts_before") + F.row_number().over(inside)).cast("int"))
            .select("customer_id", "version", F.col("at").alias("valid_from"), F.col("end.at").alias("valid_to"), "now.*",
                    (F.coalesce("end.nth", F.col("all_records") + 1) - F.col("nth")).alias("records")))


def monthly_churn(typed: DataFrame) -> DataFrame:
    """Churn and revenue by calendar month, each customer counted once a month by its latest record of that month.

    Ties go to the greatest source_file, then monthly_charges, then churned.
    `rate_change` compares with the calendar month before and is null behind a gap.
    """
    latest = F.max(F.struct("extracted_at", "source_file", "monthly_charges", "churned")).alias("r")
    customers = typed.groupBy("customer_id", F.trunc("extracted_at", "month").alias("month")).agg(latest)
    lost = money_sum(F.when(F.col("r.churned") == 1, F.col("r.monthly_charges")))
    months = customers.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("r.churned").cast("long").alias("churned"),
        F.coalesce(money_sum("r.monthly_charges"), F.lit(0.0)).alias("mrr"), F.coalesce(lost, F.lit(0.0)).alias("mrr_lost"))
    rate = ratio("churned", "customers")
    low, high = wilson_bounds(F.col("churned"), F.col("customers"))
    in_order = Window.orderBy("month")  # one row per month
    before = F.when(F.lag("month").over(in_order) == F.add_months("month", -1), F.lag(rate).over(in_order))
    return months.select("month", "customers", "churned", rate.alias("churn_rate"), low.alias("ci_low"), high.alias("ci_high"),
                         "mrr", "mrr_lost", (rate - before).alias("rate_change"))
