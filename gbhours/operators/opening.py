"""Opening allocations: what each app was running when a window opened.

Rules, the first that yields a row wins (per app and window):

``first_event``
    The app's earliest billable in-window events; their previous values.
``next_event``
    Apps without in-window events: the earliest event strictly after the
    window with a billable previous state, when it says the app was STARTED.
``prior_event``
    Apps with neither: the latest event strictly before the window with a
    billable state, when it left the app STARTED.
``inventory``
    Running inventory processes of apps with no event at all.

Ties keep every row: two different events at the deciding time both open
an allocation.  An event exactly at a window end is neither inside nor
after that window.

How it scales.  Every event is tagged with its bucket (see
:mod:`gbhours.operators.window`) and with the *kinds* of deciding event it
can be: ``first`` for its own window, ``after`` for windows at least two
buckets earlier, ``after_edge`` for the window just before its bucket (it
must lie strictly after that window's end) and ``before`` for later
windows.  A ``rank() == 1`` per (app, bucket, kind) keeps only the tied
extreme rows; Spark runs it as a partial ``WindowGroupLimit`` before the
shuffle, so the busiest app sends a handful of rows per task, not its
history.  Each (app, bucket, kind) is summarised by its time, whether it
can open an allocation, and the distinct allocations it opens; the
per-app choice for all K windows is made with range frames over the
bucket number, O(K) per app.  One pass over the log serves any number of
consecutive windows.

Tasks are sized by the bytes that they read, but the choice makes a row for
each app and window.  With several windows the rows are therefore dealt to a
number of tasks that grows with the log, so that what one task holds stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gbhours.functions.billing import is_billable, ntz, zero_if_stopped
from gbhours.operators.events import LEDGER_COLUMNS
from gbhours.operators.window import BillingWindows

FIRST = "first"
AFTER = "after"
AFTER_EDGE = "after_edge"
BEFORE = "before"

CANDIDATE_COLUMNS = (
    "app_guid",
    "created_at",
    "org_guid",
    "space_name",
    "state",
    "previous_state",
    "memory_in_mb_per_instance",
    "instance_count",
    "previous_memory_in_mb_per_instance",
    "previous_instance_count",
)


#: From so many windows on, even the busiest app has few enough events in each of them for one task.
MANY_WINDOWS = 8


#: So many events of a log, billed for several windows, make the rows of one task.
EVENTS_PER_TASK = 50_000


def tasks_for(events: DataFrame, wins: BillingWindows) -> int | None:
    """How many tasks share the bills of several windows: as many as shuffles have, more for a long log; None with one window."""
    if wins.count < 2:
        return None
    return max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), events.count() // EVENTS_PER_TASK)


def deal(rows: DataFrame, wins: BillingWindows, *keys: str, least: int = 2, tasks: int | None = None) -> DataFrame:
    """With ``least`` windows or more, the rows in ``tasks``, or as many as shuffles have; these are not merged again."""
    if wins.count < least:
        return rows
    return rows.repartition(tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def deciding_events(
    events: DataFrame, wins: BillingWindows, keep: tuple[str, ...] = (), tasks: int | None = None
) -> DataFrame:
    """The tied extreme rows per (app, bucket, kind): the only events an opening can come from."""
    k = wins.count
    ts = F.col("created_at")
    st = is_billable("state")
    pv = is_billable("previous_state")
    ev = events.where(st | pv).select(*CANDIDATE_COLUMNS, *keep).withColumn("b", wins.bucket(ts))
    # An app's events of one of many windows are few; ranking them where they meet spares a sort of all that a task scans.
    ev = deal(ev, wins, "app_guid", "b", least=MANY_WINDOWS, tasks=tasks)
    b = F.col("b")
    kinds = [
        F.when((b >= 0) & (b < k) & st & pv, FIRST),
        F.when((b >= 1) & pv & (ts > wins.bucket_start(b)), AFTER_EDGE),
        F.when((b <= k - 2) & st, BEFORE),
    ]
    if k >= 2:
        kinds.append(F.when((b >= 2) & pv, AFTER))
    tagged = ev.select("*", F.explode(F.array_compact(F.array(*kinds))).alias("kind"))
    is_before = F.col("kind") == BEFORE  # the latest of these decides, the earliest of all others
    order = Window.partitionBy("app_guid", "b", "kind").orderBy(F.when(~is_before, ts), F.when(is_before, ts).desc())
    return tagged.withColumn("r", F.rank().over(order)).where(F.col("r") == 1).drop("r")


def _yields(kind: Column) -> Column:
    """Whether a deciding row can open an allocation under its rule."""
    return (
        F.when(kind == FIRST, F.lit(True))
        .when(kind == BEFORE, F.col("state") == "STARTED")
        .otherwise(F.col("previous_state") == "STARTED")
    )


def _opening_values(kind: Column, keep: tuple[str, ...]) -> Column:
    """The allocation a deciding row opens: place, state, memory and instance count."""
    is_first = kind == FIRST
    is_before = kind == BEFORE
    return F.struct(
        F.col("org_guid").alias("org_guid"),
        F.col("space_name").alias("space_name"),
        F.when(is_first, F.col("previous_state")).otherwise(F.lit("STARTED")).alias("state"),
        F.when(is_before, F.col("memory_in_mb_per_instance"))
        .otherwise(F.col("previous_memory_in_mb_per_instance"))
        .alias("memory_in_mb_per_instance"),
        F.when(is_first, zero_if_stopped("previous_state", "previous_instance_count"))
        .when(is_before, F.col("instance_count"))
        .otherwise(F.col("previous_instance_count"))
        .alias("instance_count"),
        *keep,
    )


def summarise_deciding(deciding: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One entry per (app, bucket, kind): time, whether it opens, and the distinct allocations.

    The aggregate runs on the partitioning the rank already made.
    """
    kind = F.col("kind")
    yields = _yields(kind)
    return deciding.groupBy("app_guid", "b", "kind").agg(
        F.min("created_at").alias("t"),
        F.max(yields).alias("yields"),
        F.collect_set(F.when(yields, _opening_values(kind, keep))).alias("vals"),
    )


def choose_openings(entries: DataFrame, wins: BillingWindows, tasks: int | None = None) -> DataFrame:
    """Per app and window, the deciding entry whose allocations open the window, if any.

    Each app gets one grid row per window; the entries of all its buckets
    are unioned in, and range frames over the bucket number find, per
    window, the entry of its own bucket, the earliest next-event entry and
    the latest prior-event entry.  That is O(K) work per app.
    Output: app_guid, w, rule and ``vals`` (the allocations to open).
    """
    k = wins.count
    kind = F.col("kind")

    def entry_if(name: str) -> Column:
        return F.when(kind == name, F.struct("t", "yields", "vals"))

    spread = deal(entries, wins, "app_guid", tasks=tasks).select(
        "app_guid",
        "b",
        F.lit(False).alias("grid"),
        entry_if(FIRST).alias("first_e"),
        entry_if(AFTER_EDGE).alias("edge_e"),
        entry_if(AFTER).alias("after_e"),
        entry_if(BEFORE).alias("before_e"),
    )
    found = ("first_e", "edge_e", "after_e", "before_e")
    # One of an app's entries brings the app's grid rows along, so that the log is read once.
    leads = F.row_number().over(Window.partitionBy("app_guid").orderBy("b")) == 1
    entry = F.struct("b", "grid", *found)
    empty = [F.lit(None).cast(spread.schema[c].dataType).alias(c) for c in found]
    grid = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda w: F.struct(w.alias("b"), F.lit(True).alias("grid"), *empty))
    rows = F.when(F.col("leads"), F.concat(F.array(entry), grid)).otherwise(F.array(entry))
    spread = spread.withColumn("leads", leads).select("app_guid", F.inline(rows))
    by_app = Window.partitionBy("app_guid").orderBy("b")
    framed = spread.select(
        "app_guid",
        "b",
        "grid",
        F.max("first_e").over(by_app.rangeBetween(0, 0)).alias("first"),
        F.min("edge_e").over(by_app.rangeBetween(1, 1)).alias("edge"),
        F.min("after_e").over(by_app.rangeBetween(2, Window.unboundedFollowing)).alias("later"),
        F.max("before_e").over(by_app.rangeBetween(Window.unboundedPreceding, -1)).alias("prior"),
    ).where(F.col("grid"))
    nxt = F.least(F.col("edge"), F.col("later"))
    rule = (
        F.when(F.col("first").isNotNull(), F.lit("first_event"))
        .when(nxt.isNotNull() & nxt["yields"], F.lit("next_event"))
        .when(F.col("prior").isNotNull() & F.col("prior")["yields"], F.lit("prior_event"))
    )
    vals = (
        F.when(F.col("first").isNotNull(), F.col("first")["vals"])
        .when(nxt.isNotNull() & nxt["yields"], nxt["vals"])
        .when(F.col("prior").isNotNull() & F.col("prior")["yields"], F.col("prior")["vals"])
    )
    return framed.select("app_guid", F.col("b").alias("w"), rule.alias("rule"), vals.alias("vals")).where(
        F.col("rule").isNotNull()
    )


def event_openings(
    events: DataFrame, wins: BillingWindows, keep: tuple[str, ...] = (), tasks: int | None = None
) -> DataFrame:
    """Opening rows from events (rules first_event, next_event, prior_event), distinct per rule.

    Columns: ``w``, ``rule``, the eight ledger columns and the events' own
    columns named in ``keep``.  The log is
    scanned once; no join back to it is needed because the tied rows'
    allocations travel with the per-app summary.
    """
    return opening_rows(summarise_deciding(deciding_events(events, wins, keep, tasks), keep), wins, keep, tasks)


def opening_rows(
    entries: DataFrame, wins: BillingWindows, keep: tuple[str, ...] = (), tasks: int | None = None
) -> DataFrame:
    """The ledger rows of the openings that summarised deciding events give."""
    chosen = choose_openings(entries, wins, tasks)
    rows = chosen.select("app_guid", "w", "rule", F.explode("vals").alias("v"))
    return rows.select(
        "w",
        "rule",
        wins.start_of(F.col("w")).alias("created_at"),
        "app_guid",
        "v.org_guid",
        "v.space_name",
        "v.state",
        "v.memory_in_mb_per_instance",
        "v.instance_count",
        wins.interval_of(F.col("w")).alias("dt"),
        *[f"v.{c}" for c in keep],
    )


def event_apps(events: DataFrame) -> DataFrame:
    """Every app with at least one event of any state at any time."""
    return events.select("app_guid").distinct()


def running_inventory(inventory: DataFrame, wins: BillingWindows) -> DataFrame:
    """Inventory rows STARTED with instances > 0, unchanged since before the first window."""
    changed = F.coalesce(F.col("updated_at"), F.col("created_at"))
    return inventory.where((F.col("state") == "STARTED") & (F.col("instances") > 0) & (changed < ntz(wins.t_start)))


def inventory_openings(inventory: DataFrame, events: DataFrame, wins: BillingWindows) -> DataFrame:
    """Opening rows for running processes of apps without any event, per window, distinct.

    A process counts for window ``w`` when its last change lies strictly
    before the window start.  Columns: ``w``, ``rule`` and the ledger columns.
    """
    k = wins.count
    changed = F.coalesce(F.col("updated_at"), F.col("created_at"))
    running = inventory.where((F.col("state") == "STARTED") & (F.col("instances") > 0))
    running = running.withColumn("first_w", wins.bucket(changed) + 1).where(F.col("first_w") < k)
    quiet = deal(running, wins, "app_guid").join(event_apps(events), on="app_guid", how="left_anti")
    # Equal allocations open a window once, from the first that one of them is there for.
    alike = quiet.groupBy("app_guid", "org_guid", "space_name", "memory", "instances").agg(F.min("first_w").alias("first_w"))
    return alike.withColumn("w", F.explode(F.sequence("first_w", F.lit(k - 1)))).select(
        "w",
        F.lit("inventory").alias("rule"),
        wins.start_of(F.col("w")).alias("created_at"),
        "app_guid",
        "org_guid",
        "space_name",
        F.lit("STARTED").alias("state"),
        F.col("memory").alias("memory_in_mb_per_instance"),
        F.col("instances").alias("instance_count"),
        wins.interval_of(F.col("w")).alias("dt"),
    )


def covered_apps(in_window: DataFrame, openings: DataFrame) -> DataFrame:
    """Apps settled by an in-window event or by a next-event opening, per window."""
    nxt = openings.where(F.col("rule") == "next_event").select("w", "app_guid")
    return in_window.select("w", "app_guid").unionByName(nxt).distinct()


def select_rule(openings: DataFrame, rule: str) -> DataFrame:
    return openings.where(F.col("rule") == rule).select("w", *LEDGER_COLUMNS)
