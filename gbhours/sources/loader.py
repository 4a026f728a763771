"""Loading environments' dumps into the event, organization and inventory tables.

A load is a validated, all-or-nothing full refresh of three tables:

1. Every kind of dump is validated first (:func:`dump_violations`).  Any
   violation rejects the whole load and no table changes.  The report of
   bad lines (file, line and reason) is stored beside the tables.
2. Otherwise the three tables are written into a fresh version folder
   under the target (events in order of time, so later windowed reads skip
   most files and row groups), and only then is the ``CURRENT`` pointer of the
   target switched to it, by writing a new pointer file and renaming it
   over the old one.  Readers follow the pointer, so they see the old three
   tables or the new three tables, never a mix; a load that stops half way
   leaves an unreferenced folder and the old tables readable, and a rerun
   writes the same tables again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gbhours.session import materialize
from gbhours.sources.versioned import read_pointer, write_pointer
from gbhours.sources.dumps import KINDS, UNIQUE_GUID_KINDS, dump_violations, kind_of, loadable, parse_lines

TARGET_TABLES = tuple(KINDS)


@dataclass
class LoadResult:
    summary: DataFrame
    violations: DataFrame
    version: str | None


def current_version(spark: SparkSession, target: str) -> str | None:
    """The version folder the target's pointer names, or None before the first load."""
    return read_pointer(spark, target)


def read_loaded(spark: SparkSession, target: str, table: str) -> DataFrame:
    """A loaded table as of the target's current version."""
    version = current_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"nothing has been loaded into {target}")
    return spark.read.parquet(f"{target.rstrip('/')}/{version}/{table}")


def _replace_tables(spark: SparkSession, target: str, tables: dict[str, DataFrame], beside: dict[str, DataFrame] | None = None) -> str:
    """Writes all tables, and what belongs beside them, as a new version and then switches to it."""
    version = f"v-{uuid.uuid4().hex}"
    for name, rows in (tables | (beside or {})).items():
        if name == "app_usage_events":
            rows = rows.repartitionByRange("created_at").sortWithinPartitions("created_at")
        rows.write.mode("error").parquet(f"{target.rstrip('/')}/{version}/{name}")
    write_pointer(spark, target, version)
    return version


QUARANTINE = "quarantine"


def salvage_environments(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Loads what can be loaded of all dumps and returns the ``outcome`` of every line.

    ``bad`` lines cannot be read.  Lines of events or organizations that
    repeat a guid are compared: if all of its lines say the same, the first by
    file and number is ``loaded`` and the others are each a ``copy``; if not,
    all are in ``conflict``, for a person to choose.  Every other line is
    ``loaded``.  The three tables are replaced together, with the bad and
    conflicting lines and their reasons beside them as ``quarantine``.
    """
    lines = lines.dropDuplicates(["source_file", "line_no"])
    parsed = {kind: materialize(parse_lines(lines, kind, keep=("line",)), f"parsed-{kind}") for kind in TARGET_TABLES}
    place = F.struct("source_file", "line_no")
    judged, tables = [], {}
    for kind, rows in parsed.items():
        good = F.col("field_count_ok") & ~F.col("bad_value") & ~F.col("null_required")
        outcome = F.when(~good, "bad").otherwise("loaded")
        if kind in UNIQUE_GUID_KINDS:
            values = F.struct(*[name for name, _ in KINDS[kind][0]])
            guids = rows.where(good).groupBy(F.col("guid").alias("repeated")).agg(
                F.min(place).alias("first"), (F.min(values) == F.max(values)).alias("same"), F.count("*").alias("n")
            ).where("n > 1")
            rows = rows.join(guids, good & (F.col("guid") == F.col("repeated")), "left")
            outcome = (
                F.when(~good, "bad").when(F.col("repeated").isNull(), "loaded").when(~F.col("same"), "conflict")
                .when(F.col("first") == place, "loaded").otherwise("copy")
            )
        found = materialize(rows.withColumn("outcome", outcome), f"judged-{kind}")
        tables[kind] = found.where("outcome = 'loaded'").select(*[name for name, _ in KINDS[kind][0]])
        judged.append(found.select("source_file", "line_no", "line", "outcome"))
    unknown = lines.where(kind_of(F.col("source_file")).isNull())
    judged.append(unknown.select("source_file", "line_no", "line", F.lit("bad").alias("outcome")))
    outcomes = reduce(DataFrame.unionByName, judged)
    reasons = dump_violations(lines, parsed).where("reason <> 'duplicate_guid'").select("source_file", "line_no", "reason")
    texts = outcomes.where("outcome IN ('bad', 'conflict')").join(reasons, ["source_file", "line_no"], "left")
    quarantine = texts.select("source_file", "line_no", "line", F.coalesce("reason", F.lit("conflicting_guid")).alias("reason"))
    _replace_tables(spark, target, tables, {QUARANTINE: quarantine})
    return outcomes.drop("line")


def load_environments(spark: SparkSession, lines: DataFrame, target: str) -> LoadResult:
    """Validate all dumps, then replace the three tables together, or change nothing."""
    # Parse every kind once into the shared checkpoint folder; validation
    # and the load both read the typed rows.
    parsed = {kind: materialize(parse_lines(lines, kind), f"parsed-{kind}") for kind in TARGET_TABLES}
    report = f"{target.rstrip('/')}/bad-lines-{uuid.uuid4().hex}"
    dump_violations(lines, parsed).write.parquet(report)
    violations = spark.read.parquet(report)
    kinds = lines.select("source_file", kind_of(F.col("source_file")).alias("table_name"))
    per_kind = kinds.where(F.col("table_name").isNotNull()).groupBy("table_name").agg(
        F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("lines")
    )
    bad = (
        violations.select("source_file", "line_no", kind_of(F.col("source_file")).alias("table_name"))
        .distinct()
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    names = spark.createDataFrame([(t,) for t in TARGET_TABLES], "table_name string")
    stats = names.join(per_kind, "table_name", "left").join(bad, "table_name", "left").select(
        "table_name",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
    )
    rejected = violations.where(kind_of(F.col("source_file")).isNotNull()).limit(1).count() > 0
    version = None
    loaded = {t: 0 for t in TARGET_TABLES}
    if not rejected:
        version = _replace_tables(spark, target, {t: loadable(parsed[t], t).drop("source_file", "line_no") for t in TARGET_TABLES})
        loaded = {t: read_loaded(spark, target, t).count() for t in TARGET_TABLES}
    counts = spark.createDataFrame(list(loaded.items()), "table_name string, loaded bigint")
    summary = stats.join(counts, "table_name").select(
        "table_name",
        "files",
        "lines",
        "violations",
        F.lit("rejected" if rejected else "replaced").alias("status"),
        "loaded",
    )
    return LoadResult(summary=summary, violations=violations, version=version)
