"""Audits around the report: quirks of the billing rules, unbilled usage, data checks, rankings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gbhours.functions.billing import round_gb_hours
from gbhours.operators.report import EXCLUDED_ORG_KEYS, org_display_names, org_keys
from gbhours.sources.tables import EVENT_REQUIRED, ORG_REQUIRED


def tied_first_events(in_window: DataFrame, first_openings: DataFrame) -> DataFrame:
    """Apps whose earliest in-window time holds several events, with the openings they produce."""
    per_time = in_window.groupBy("w", "app_guid", "created_at").agg(F.count(F.lit(1)).alias("events"))
    first = per_time.groupBy("w", "app_guid").agg(F.min(F.struct("created_at", "events")).alias("f"))
    tied = first.select("w", "app_guid", F.col("f.created_at").alias("first_at"), F.col("f.events").alias("events"))
    tied = tied.where(F.col("events") > 1)
    openings = first_openings.groupBy("w", "app_guid").agg(F.count(F.lit(1)).alias("openings"))
    return tied.join(openings, on=["w", "app_guid"], how="left").select(
        "w", "app_guid", "first_at", "events", F.coalesce("openings", F.lit(0)).cast("bigint").alias("openings")
    )


def unknown_org_usage(mb_seconds: DataFrame, orgs: DataFrame) -> DataFrame:
    """Usage whose org guid has no organizations row (the report drops it)."""
    unknown = mb_seconds.join(orgs.select(F.col("guid").alias("org_guid")), "org_guid", "left_anti")
    return unknown.groupBy("w", "org_guid").agg(
        F.count_distinct("app_guid").alias("apps"), round_gb_hours(F.sum("mb_seconds")).alias("gb_hours")
    )


def billing_disabled_usage(mb_seconds: DataFrame, orgs: DataFrame) -> DataFrame:
    """Window usage of organizations whose billing flag is false or unset, platform orgs included."""
    per_org = mb_seconds.groupBy("w", "org_guid").agg(F.sum("mb_seconds").alias("mb"))
    off = orgs.where(~F.coalesce(F.col("billing_enabled"), F.lit(False))).select(
        F.col("guid").alias("org_guid"), F.col("name").alias("org_name"), "billing_enabled"
    )
    joined = per_org.join(off, "org_guid", "inner")
    return joined.groupBy("w", "org_guid", "org_name", "billing_enabled").agg(
        round_gb_hours(F.sum("mb")).alias("gb_hours")
    )


def top_apps_per_org(gb_hours: DataFrame, orgs: DataFrame, n: int = 5, excluded=EXCLUDED_ORG_KEYS) -> DataFrame:
    """The ``n`` apps with the most GB-hours per (case-insensitive) organization name."""
    named = gb_hours.join(org_keys(orgs), "org_guid", "inner").where(~F.col("name_key").isin(*excluded))
    per_app = named.groupBy("w", "name_key", "app_guid").agg(F.sum("gb_hours").alias("gb_hours"))
    per_app = per_app.where(F.col("gb_hours").isNotNull())
    order = Window.partitionBy("w", "name_key").orderBy(F.col("gb_hours").desc(), F.col("app_guid").asc())
    ranked = per_app.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    names = org_display_names(orgs).select("name_key", "org_name")
    return ranked.join(names, "name_key").select("w", "org_name", F.col("rank").cast("int"), "app_guid", "gb_hours")


def _null_counts(df: DataFrame, table: str, required) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    stacked = F.expr(
        "stack({n}, {pairs}) as (column_name, count)".format(
            n=len(required), pairs=", ".join(f"'{c}', `{c}`" for c in required)
        )
    )
    return counts.select(F.lit(table).alias("table_name"), stacked).select(
        "table_name", "column_name", F.lit("null").alias("problem"), "count"
    )


def _duplicate_guids(df: DataFrame, table: str) -> DataFrame:
    repeated = df.where(F.col("guid").isNotNull()).groupBy("guid").count().where(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(table).alias("table_name"), F.lit("guid").alias("column_name"), F.lit("duplicate").alias("problem"), "count"
    )


def loaded_table_violations(events: DataFrame, orgs: DataFrame) -> DataFrame:
    """Missing required values and repeated guids in the loaded tables; empty means reportable."""
    parts = [
        _null_counts(events, "app_usage_events", EVENT_REQUIRED),
        _duplicate_guids(events, "app_usage_events"),
        _null_counts(orgs, "organizations", ORG_REQUIRED),
        _duplicate_guids(orgs, "organizations"),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("count") > 0)


def edge_case_audit(
    *,
    edge: DataFrame,
    ties: DataFrame,
    twins: DataFrame,
    dropped: DataFrame,
    space_names: DataFrame,
    ledger: DataFrame,
    prior: DataFrame,
    bounds: DataFrame,
    unknown_usage: DataFrame,
    in_window_time,
) -> DataFrame:
    """One row per (rule, app) that a reproduced billing quirk affects, with the rows behind it.

    ``in_window_time`` maps a timestamp column to the window test.
    """
    def count_rows(df: DataFrame, rule: str) -> DataFrame:
        return df.groupBy("app_guid").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(rule).alias("rule"), "app_guid", "rows")

    after_stop = prior.join(bounds.where(F.col("next_after").isNotNull()).select("app_guid"), "app_guid", "left_semi")
    parts = [
        count_rows(edge, "edge"),
        ties.select(F.lit("tie").alias("rule"), "app_guid", F.col("events").alias("rows")),
        count_rows(twins.where(in_window_time(F.col("created_at"))), "twin"),
        count_rows(dropped, "dropped"),
        count_rows(
            space_names.where(in_window_time(F.col("first_seen")) | in_window_time(F.col("last_seen"))), "space_change"
        ),
        count_rows(ledger.where(F.col("memory_in_mb_per_instance").isNull()), "null_memory"),
        count_rows(after_stop, "prior_after_stop"),
        count_rows(unknown_usage, "unknown_org"),
    ]
    # Each part is counted in tasks of its own; in one stage, every task would report on the operators of all parts.
    counted = [part.hint("rebalance") for part in parts]
    return reduce(DataFrame.unionByName, counted).select("rule", "app_guid", F.col("rows").cast("bigint"))
