"""Daily usage history per organization: forecasts and anomalies.

Both start from the report of every calendar day billed alone (one pass
over the log for all days, see :class:`gbhours.plans.billing.BillingPlan`),
summed per organization name, with days without a report row counted as
zero.  The per-org series hold one row per day, so their windows are tiny.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gbhours.operators.window import BillingWindows
from gbhours.plans.billing import BillingPlan
from gbhours.session import materialize

HISTORY_START = date(2025, 11, 1)
TRAIN_END = date(2026, 2, 28)
HORIZON_END = date(2026, 3, 14)


def daily_org_totals(plan: BillingPlan) -> DataFrame:
    """Per organization name and day: the sum of the day's report totals (NULLs skipped, 0 if none).

    ``plan`` must bill consecutive daily windows.  Its sums are stored, as
    they are read twice: for the names and for their days.
    """
    wins = plan.wins
    rep = plan.usage_report.select(wins.start_of(F.col("w")).cast("date").alias("day"), "org_name", "total_gb_hours")
    sums = materialize(rep.groupBy("org_name", "day").agg(F.sum("total_gb_hours").alias("total")), "daily-org-sums")
    first, last = wins.t_start.date(), (wins.t_end - timedelta(days=1)).date()
    days = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))
    grid = sums.select("org_name").distinct().select("org_name", F.explode(days).alias("day"))
    return grid.join(sums, ["org_name", "day"], "left").select(
        "org_name", "day", F.coalesce(F.col("total").cast("double"), F.lit(0.0)).alias("gb_hours")
    )


def daily_plan(events, orgs, inventory, first: date = HISTORY_START, last: date = HORIZON_END) -> BillingPlan:
    return BillingPlan(events, orgs, inventory, BillingWindows.daily(first, last + timedelta(days=1)))


# Level forecasters compared by backtest: the last value, means of the
# last few days, and simple exponential smoothing.
MEAN_DAYS = (3, 7, 28)
SMOOTHING = (0.2, 0.5)


def level_candidates(totals: DataFrame, cut: date) -> DataFrame:
    """Per org and forecaster, the level forecast from the days up to ``cut``: (org_name, model, level)."""
    hist = totals.where(F.col("day") <= F.lit(cut)).withColumn("age", F.datediff(F.lit(cut), F.col("day")))
    first = hist.groupBy("org_name").agg(F.max("age").alias("span"))
    hist = hist.join(first, "org_name")
    aggs = [F.max(F.when(F.col("age") == 0, F.col("gb_hours"))).alias("last")]
    for n in MEAN_DAYS:
        aggs.append(F.avg(F.when(F.col("age") < n, F.col("gb_hours"))).alias(f"mean{n}"))
    for a in SMOOTHING:
        # Smoothed level after the last day: weight a(1-a)^age, the oldest day keeps (1-a)^span.
        weight = F.when(F.col("age") == F.col("span"), F.pow(F.lit(1 - a), F.col("age"))).otherwise(
            F.lit(a) * F.pow(F.lit(1 - a), F.col("age"))
        )
        aggs.append(F.sum(F.col("gb_hours") * weight).alias(f"ses{int(a * 10)}"))
    wide = hist.groupBy("org_name").agg(*aggs)
    names = ["last", *[f"mean{n}" for n in MEAN_DAYS], *[f"ses{int(a * 10)}" for a in SMOOTHING]]
    stacked = F.expr(f"stack({len(names)}, " + ", ".join(f"'{n}', `{n}`" for n in names) + ") as (model, level)")
    return wide.select("org_name", stacked)


def forecast_org_usage(
    totals: DataFrame, train_end: date = TRAIN_END, horizon_end: date = HORIZON_END, backtest_days: int = 14
) -> DataFrame:
    """Daily GB-hours per org for the days after ``train_end`` up to ``horizon_end``.

    Each forecaster predicts a constant level.  The one used is chosen by
    backtest: every forecaster predicts the last ``backtest_days`` training
    days from the days before them, and the one with the lowest mean
    absolute error over all orgs wins.  Only orgs with usage in training
    are forecast, and only training days are read.
    """
    train = totals.where(F.col("day") <= F.lit(train_end))
    active = train.groupBy("org_name").agg(F.sum("gb_hours").alias("s")).where(F.col("s") != 0).select("org_name")
    cut = train_end - timedelta(days=backtest_days)
    held_out = train.where(F.col("day") > F.lit(cut)).join(active, "org_name", "left_semi")
    scored = level_candidates(train, cut).join(held_out, "org_name")
    errors = scored.groupBy("model").agg(F.avg(F.abs(F.col("level") - F.col("gb_hours"))).alias("mae"))
    best = errors.orderBy("mae", "model").first()
    model = best["model"] if best else "last"
    levels = level_candidates(train, train_end).where(F.col("model") == model).join(active, "org_name", "left_semi")
    days = F.sequence(F.lit(train_end + timedelta(days=1)), F.lit(horizon_end), F.expr("INTERVAL 1 DAY"))
    return levels.select(
        "org_name", F.explode(days).alias("day"), F.coalesce(F.col("level"), F.lit(0.0)).alias("predicted_gb_hours")
    )


def usage_anomalies(totals: DataFrame, history_days: int = 28, min_history: int = 14, threshold: float = 3.0) -> DataFrame:
    """Org-days whose GB-hours depart sharply from the org's own preceding days.

    Baseline: mean and standard deviation of the previous ``history_days``
    days.  A day is flagged when it lies ``threshold`` deviations away and
    differs from the mean by at least a quarter of the mean (and one
    GB-hour), so near-constant series do not flag rounding noise.
    """
    past = Window.partitionBy("org_name").orderBy("day").rowsBetween(-history_days, -1)
    scored = totals.select(
        "org_name",
        "day",
        "gb_hours",
        F.avg("gb_hours").over(past).alias("baseline_mean"),
        F.stddev_samp("gb_hours").over(past).alias("baseline_std"),
        F.count(F.lit(1)).over(past).alias("history"),
    )
    gap = F.col("gb_hours") - F.col("baseline_mean")
    z = F.when(F.col("baseline_std") > 0, gap / F.col("baseline_std"))
    flagged = scored.where(
        (F.col("history") >= min_history)
        & (F.abs(gap) >= F.greatest(F.lit(1.0), 0.25 * F.abs(F.col("baseline_mean"))))
        & (F.coalesce(F.abs(z), F.lit(float("inf"))) >= threshold)
    )
    return flagged.select(
        "org_name",
        "day",
        "gb_hours",
        "baseline_mean",
        "baseline_std",
        z.alias("z_score"),
        F.when(gap > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("direction"),
    )
