"""Credits and charges for a bill that went out before all of its events had arrived."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gbhours.functions.billing import ntz
from gbhours.operators.report import EXCLUDED_ORG_KEYS
from gbhours.plans.billing import BillingPlan


def report_corrections(plan: BillingPlan, deliveries: DataFrame, issued_at: datetime) -> DataFrame:
    """Each org name, space and tier whose GB-hours now differ from those billed at ``issued_at``.

    The issued bill knew only the events delivered by then; how often an
    event was delivered makes no difference.  What is missing on one side
    counts as 0, and a negative correction is a credit.
    """
    arrived = deliveries.where(F.col("arrived_at") <= ntz(issued_at)).select(F.col("event_guid").alias("guid"))
    issued = replace(plan, events=plan.events.join(arrived, "guid", "left_semi"))
    both = issued.tier_usage.withColumn("issued", F.lit(True)).unionByName(plan.tier_usage.withColumn("issued", F.lit(False)))

    def total(side: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(side), F.col("total_gb_hours"))), F.lit(0)).cast("decimal(38,2)")

    values = both.where(~F.col("name_key").isin(*EXCLUDED_ORG_KEYS)).groupBy("org_name", "space_name", "tier").agg(
        total("issued").alias("issued_gb_hours"), total("NOT issued").alias("current_gb_hours")
    )
    correction = (F.col("current_gb_hours") - F.col("issued_gb_hours")).cast("decimal(38,2)")
    return values.where("issued_gb_hours <> current_gb_hours").withColumn("correction_gb_hours", correction)
