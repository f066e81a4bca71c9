"""Cleaning: typed load checks, trimming, flag encoding, bands, dedup and the cleaning log.

``stage_customers`` turns the raw extract into one row per customer in a
single aggregation: every raw row is trimmed and cast, the load fails on a
null key or an uncastable number, and the latest record per trimmed key wins.
The dedup is a ``groupBy(key).agg(max(struct(...)))``: Spark combines map-side
before the shuffle, so a key holding a large share of the rows (such as a test
account) collapses to one row per task instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens import config as C
from churnlens.functions.numeric import band, col
from churnlens.session import checkpoint_dir

TEXT_COLUMNS = ("gender", "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
                "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
                "PaymentMethod")


def checked_cast(c, to: str, what: str) -> Column:
    """Cast trimmed text; a non-null value that does not parse fails the job (independent of ANSI mode)."""
    t = F.trim(col(c))
    parsed = t.try_cast(to)
    return F.when(t.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"uncastable {what}: '"), t, F.lit("'")))
                  ).otherwise(parsed)


def required_key(c, what: str = "customerID") -> Column:
    """Trimmed key; a null key fails the job."""
    t = F.trim(col(c))
    return F.when(t.isNull(), F.raise_error(F.lit(f"null {what} in extract"))).otherwise(t)


def yes_flag(c) -> Column:
    """True only for exactly 'Yes' after trimming (case-sensitive); null stays null."""
    return F.trim(col(c)) == F.lit("Yes")


def label_from_text(c, positive: str = "Yes") -> Column:
    """1 for the positive text after trimming, 0 for anything else including null."""
    return F.when(F.trim(col(c)) == positive, F.lit(1)).otherwise(F.lit(0))


def impute_blank_numeric(c, fill: float = 0.0) -> tuple[Column, Column]:
    """(value, was_blank): text parsed as double, else ``fill``; was_blank only for null or blank text."""
    t = F.trim(col(c))
    value = F.coalesce(t.try_cast("double"), F.lit(fill))
    was_blank = F.coalesce(t == F.lit(""), F.lit(True))
    return value, was_blank


def addon_count(cols: Sequence[str] = C.ADDONS, value: str = "Yes") -> Column:
    """How many of ``cols`` equal ``value`` (nulls count as not equal)."""
    total = None
    for c in cols:
        term = F.when(F.col(c) == value, F.lit(1)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return total


def typed_rows(raw: DataFrame) -> DataFrame:
    """Trim and cast every raw row to the staged columns (before dedup); load checks live here."""
    tenure = checked_cast("tenure", "int", "tenure")
    senior = checked_cast("SeniorCitizen", "int", "SeniorCitizen")
    charges = checked_cast("MonthlyCharges", "double", "MonthlyCharges")
    total, blank = impute_blank_numeric("TotalCharges")
    text = {C.RENAMES[c]: F.trim(F.col(c)) for c in TEXT_COLUMNS}
    return raw.select(
        required_key("customerID").alias("customer_id"),
        F.col("extracted_at"), F.col("source_file"),
        text["gender"].alias("gender"),
        (senior == 1).alias("is_senior"),
        yes_flag("Partner").alias("has_partner"),
        yes_flag("Dependents").alias("has_dependents"),
        tenure.alias("tenure_months"),
        yes_flag("PhoneService").alias("has_phone"),
        *[text[c].alias(c) for c in ("multiple_lines", "internet_service") + C.ADDONS + ("contract",)],
        yes_flag("PaperlessBilling").alias("paperless_billing"),
        text["payment_method"].alias("payment_method"),
        charges.alias("monthly_charges"),
        total.alias("total_charges"),
        label_from_text("Churn").alias("churned"),
        blank.alias("total_charges_was_blank"),
    )


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per ``key``: greatest ``order`` tuple, remaining ties by the payload values (deterministic)."""
    packed = F.struct(*[F.col(c) for c in list(order) + [p for p in payload if p not in order]])
    # Each task sorts its rows by key before it combines them, and a well-compressed file holds more rows than a task can sort
    # in memory. So rows are first dealt into parts of even size; by the order columns too, which spread a frequent key.
    best = df.hint("rebalance", *[F.col(c) for c in (key, *order)]).groupBy(key).agg(F.max(packed).alias("__best"))
    return best.select(key, *[F.col(f"__best.{p}").alias(p) for p in payload])


DEDUP_PAYLOAD = [c for c in C.STAGED_COLUMNS
                  if c not in ("customer_id", "tenure_band", "charges_band", "n_addons",
                               "total_charges_was_blank")] + ["total_charges_was_blank"]


def stage_customers(raw: DataFrame) -> DataFrame:
    """The staged customer table: one row per trimmed key, latest ``extracted_at`` then ``source_file``."""
    typed = typed_rows(raw)
    latest = latest_per_key(typed, "customer_id", ["extracted_at", "source_file"],
                            ["extracted_at", "source_file"] + DEDUP_PAYLOAD)
    return finish_staged(latest)


def finish_staged(latest: DataFrame) -> DataFrame:
    """Derive bands and the add-on count, and put the columns in staged order."""
    return latest.select(
        *[F.col(c) for c in C.STAGED_COLUMNS if c not in
          ("tenure_band", "charges_band", "n_addons", "total_charges_was_blank")],
        band("tenure_months", C.TENURE_EDGES, C.TENURE_LABELS, "right").alias("tenure_band"),
        band("monthly_charges", C.CHARGE_EDGES, C.CHARGE_LABELS, "left").alias("charges_band"),
        F.col("total_charges_was_blank"),
        addon_count().alias("n_addons"),
    ).select(*C.STAGED_COLUMNS)


def inconsistent_total(total="total_charges", tenure="tenure_months", charge="monthly_charges",
                       tolerance: float = 0.2) -> Column:
    """Billed customers whose lifetime total is more than ``tolerance`` away from tenure x charge."""
    expected = F.col(tenure).cast("double") * F.col(charge)
    return (F.col(tenure) >= 1) & (F.abs(F.col(total) - expected) > tolerance * expected)


def cleaning_log(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Rows before, after and affected for the five cleaning steps, from one pass over each table."""
    raw_counts = raw.agg(F.count(F.lit(1)).alias("raw_rows"),
                         F.count_distinct(F.trim("customerID")).alias("raw_keys"))
    st = staged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("total_charges_was_blank")).alias("blank"),
        F.count_if(F.col("churned") == 1).alias("churners"),
        F.count_if(F.coalesce(inconsistent_total(), F.lit(False))).alias("inconsistent"))
    both = raw_counts.crossJoin(st)
    rows = F.col("rows")
    table = [
        (1, "deduplicate", F.col("raw_rows"), rows, F.col("raw_rows") - F.col("raw_keys"),
         "keep the latest record per trimmed customer key"),
        (2, "fill blank total", rows, rows, F.col("blank"), "blank or null total set to 0 and flagged"),
        (3, "encode label", rows, rows, F.col("churners"), "Churn 'Yes' is 1, anything else 0"),
        (4, "check constant columns", rows, rows, F.lit(0).cast("long"), "no constant column dropped"),
        (5, "flag inconsistent totals", rows, rows, F.col("inconsistent"),
         "kept; total differs from tenure x charge by over 20%"),
    ]
    steps = F.array(*[F.struct(F.lit(n).alias("step"), F.lit(a).alias("action"), b.alias("rows_before"),
                               af.alias("rows_after"), x.alias("rows_affected"), F.lit(d).alias("decision"))
                      for n, a, b, af, x, d in table])
    return both.select(F.inline(steps)).select(
        F.col("step").cast("int"), "action", F.col("rows_before").cast("long"),
        F.col("rows_after").cast("long"), F.col("rows_affected").cast("long"), "decision")


def slice_customers(df: DataFrame, filters: Mapping[str, str] | None) -> DataFrame:
    """AND of exact-equality filters; unset filters keep everything and a null cell never matches."""
    cond = F.lit(True)
    for c, v in (filters or {}).items():
        if v is None:
            continue
        cond = cond & F.coalesce(F.col(c) == F.lit(v), F.lit(False))
    return df.filter(cond)


def dictionary_encode(df: DataFrame, columns: Sequence[str], key: str = "customer_id",
                      broadcast_bytes: int = 10_000_000) -> DataFrame:
    """Long (key, column, value, code): code = 0-based position in the column's sorted distinct values.

    The vocabulary is a distinct over (column, value). It is stored and measured:
    up to ``broadcast_bytes`` of text it goes to every task, so that customers stay
    where they are; a larger one is joined by a shuffle.
    """
    checkpoint_dir(df.sparkSession)
    long = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("__kv")).select(key, "__kv.column", "__kv.value")
    vocab = long.filter(F.col("value").isNotNull()).select("column", "value").distinct()
    vocab = vocab.withColumn(
        "code", (F.row_number().over(Window.partitionBy("column").orderBy("value")) - 1).cast("int")).checkpoint()
    size = vocab.agg(F.sum(F.octet_length("value") + 32)).first()[0] or 0
    vocab = F.broadcast(vocab) if size <= broadcast_bytes else vocab
    return long.join(vocab, ["column", "value"], "left").select(key, "column", "value", "code")
