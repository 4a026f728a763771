"""Input tables of the metering engine and their declared schemas.

The engine reads six Parquet tables from one folder: the usage event log,
the operational organization / space / app / process tables behind the
inventory, and raw text dump lines.  Readers only ever select the columns
a job needs, so Parquet column pruning and predicate pushdown apply.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 23 columns of the usage event log, in dump order.
EVENT_FIELDS = (
    ("guid", T.StringType()),
    ("created_at", T.TimestampNTZType()),
    ("instance_count", T.IntegerType()),
    ("memory_in_mb_per_instance", T.IntegerType()),
    ("state", T.StringType()),
    ("app_guid", T.StringType()),
    ("app_name", T.StringType()),
    ("space_guid", T.StringType()),
    ("space_name", T.StringType()),
    ("org_guid", T.StringType()),
    ("buildpack_guid", T.StringType()),
    ("buildpack_name", T.StringType()),
    ("package_state", T.StringType()),
    ("parent_app_name", T.StringType()),
    ("parent_app_guid", T.StringType()),
    ("process_type", T.StringType()),
    ("task_guid", T.StringType()),
    ("task_name", T.StringType()),
    ("package_guid", T.StringType()),
    ("previous_state", T.StringType()),
    ("previous_package_state", T.StringType()),
    ("previous_memory_in_mb_per_instance", T.IntegerType()),
    ("previous_instance_count", T.IntegerType()),
)
EVENT_REQUIRED = (
    "guid",
    "created_at",
    "instance_count",
    "memory_in_mb_per_instance",
    "state",
    "app_guid",
    "app_name",
    "space_guid",
    "space_name",
    "org_guid",
)

# Organization rows as dumped (the internal id is not part of a dump).
ORG_FIELDS = (
    ("guid", T.StringType()),
    ("created_at", T.TimestampNTZType()),
    ("updated_at", T.TimestampNTZType()),
    ("name", T.StringType()),
    ("billing_enabled", T.BooleanType()),
    ("quota_definition_id", T.IntegerType()),
    ("status", T.StringType()),
    ("default_isolation_segment_guid", T.StringType()),
)
ORG_REQUIRED = ("guid", "created_at", "name")

# One inventory row per process, as built from the operational tables.
INVENTORY_FIELDS = (
    ("app_guid", T.StringType()),
    ("app_name", T.StringType()),
    ("created_at", T.TimestampNTZType()),
    ("updated_at", T.TimestampNTZType()),
    ("space_guid", T.StringType()),
    ("space_name", T.StringType()),
    ("org_guid", T.StringType()),
    ("memory", T.IntegerType()),
    ("instances", T.IntegerType()),
    ("state", T.StringType()),
)
INVENTORY_REQUIRED = ("app_guid", "app_name", "created_at", "space_guid", "space_name", "org_guid", "state")


def struct_of(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EVENT_SCHEMA = struct_of(EVENT_FIELDS)
ORG_SCHEMA = struct_of(ORG_FIELDS)
INVENTORY_SCHEMA = struct_of(INVENTORY_FIELDS)
EVENT_DDL = ", ".join(f"{name} {dtype.simpleString()}" for name, dtype in EVENT_FIELDS)
EVENT_COLUMNS = tuple(name for name, _ in EVENT_FIELDS)
ORG_COLUMNS = tuple(name for name, _ in ORG_FIELDS)
INVENTORY_COLUMNS = tuple(name for name, _ in INVENTORY_FIELDS)

TABLE_NAMES = ("app_usage_events", "organizations", "spaces", "apps", "processes", "dump_lines", "event_deliveries")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """Lazily read input tables of one data folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def events(self) -> DataFrame:
        return self.table("app_usage_events")

    @property
    def organizations(self) -> DataFrame:
        return self.table("organizations")

    @property
    def spaces(self) -> DataFrame:
        return self.table("spaces")

    @property
    def apps(self) -> DataFrame:
        return self.table("apps")

    @property
    def processes(self) -> DataFrame:
        return self.table("processes")

    @property
    def event_deliveries(self) -> DataFrame:
        return self.table("event_deliveries")

    @property
    def dump_lines(self) -> DataFrame:
        return self.table("dump_lines")
