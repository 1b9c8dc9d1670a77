"""Budget alerts: raising them from the ledger, listing, de-duplicating and
applying read/delete requests.

:func:`budget_alerts` replays the ledger without any per-row Python.  Running
spend is a prefix sum, computed in two levels so no task holds a whole
(user, category, month): daily sums are turned into day offsets on the small
daily table, then rows are summed inside each day.  The alert rule works per
(user, category, day) anyway, so the second level shares its partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.functions.dates import month_of
from coinlens.functions.money import MONEY, money, wide_percent
from coinlens.functions.numbering import group_positions
from coinlens.functions.duckdb_sql import sql_pct
from coinlens.sources.changes import ChangeRun
from coinlens.sources.tables import Tables

EXCEEDED, CRITICAL, WARNING = "budget_exceeded", "budget_critical", "budget_warning"


def unread_alerts(alerts: DataFrame) -> DataFrame:
    """Unread alerts (``is_read = false``), numbered per user newest first."""
    rows = alerts.filter(F.col("is_read") == F.lit(False)).select(
        "id", "user_id", "alert_type", "category", "percentage", "created_at",
        F.to_date("created_at").alias("_day"),
    )
    numbered = group_positions(rows, ["user_id"], "_day", ["created_at", "id"], descending=True)
    return numbered.select(
        "id", "user_id", "alert_type", "category", "percentage", "created_at",
        F.col("position").cast("int"),
    )


def unread_alert_count(users: DataFrame, alerts: DataFrame) -> DataFrame:
    """Unread alerts per user; 0 for users without any."""
    counts = alerts.groupBy("user_id").agg(F.count_if(F.col("is_read") == F.lit(False)).alias("unread"))
    return users.select(F.col("id").alias("user_id")).join(counts, "user_id", "left").select(
        "user_id", F.coalesce("unread", F.lit(0)).cast("bigint").alias("unread")
    )


def recent_alerts(alerts: DataFrame, k: int = 50) -> DataFrame:
    """Each user's k latest alerts, read or not (group limit before the shuffle)."""
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return (
        alerts.select("user_id", "id", "alert_type", "category", "is_read", "created_at")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("user_id", "rank", "id", "alert_type", "category", "is_read", "created_at")
    )


def dedup_alerts(alerts: DataFrame) -> DataFrame:
    """Keep the lowest-id alert per (user, type, category, UTC day).

    A null category or creation time never matches, so those alerts are always kept."""
    rows = alerts.select("id", "user_id", "alert_type", "category", "created_at").withColumn(
        "_day", F.to_date("created_at")
    )
    first = Window.partitionBy("user_id", "alert_type", "category", "_day")
    return (
        rows.withColumn("_first", F.min("id").over(first))
        .filter(F.col("category").isNull() | F.col("_day").isNull() | (F.col("id") == F.col("_first")))
        .select("id", "user_id", "alert_type", "category", "created_at")
    )


def apply_alert_actions(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply read, delete and read_all requests, honouring ownership.

    Actions only ever mark read or delete, so their effect does not depend on
    their order: an alert is deleted by any owned delete, read by any owned
    read, or by a read_all of its owner issued at or after its creation.
    """
    direct = (
        actions.filter(F.col("action").isin("read", "delete") & F.col("alert_id").isNotNull())
        .groupBy(F.col("alert_id").alias("id"), "user_id")
        .agg(
            F.bool_or(F.col("action") == "read").alias("_read"),
            F.bool_or(F.col("action") == "delete").alias("_delete"),
        )
    )
    read_all = (
        actions.filter(F.col("action") == "read_all")
        .groupBy("user_id")
        .agg(F.max("acted_at").alias("_read_all_at"))
    )
    joined = alerts.join(direct, ["id", "user_id"], "left").join(read_all, "user_id", "left")
    marked = F.coalesce(F.col("_read"), F.lit(False)) | F.coalesce(
        F.col("created_at") <= F.col("_read_all_at"), F.lit(False)
    )
    return joined.filter(~F.coalesce(F.col("_delete"), F.lit(False))).select(
        *[F.when(marked, F.lit(True)).otherwise(F.col(c)).alias(c) if c == "is_read" else c for c in alerts.columns]
    )


KEYS = ["user_id", "category", "_mkey"]
#: What was spent from a budget before, and which alerts were raised on which days of its month.
OPENING = "user_id long, category string, month string, spent decimal(18,2), sent array<struct<day: date, alert_type: string>>"


def budget_records(ledger: DataFrame, budgets: DataFrame, triggers: Column | None = None) -> DataFrame:
    """Each expense as two records against budgets: its spend (``_kind`` 0), under the
    month of its ``date``, and its check (``_kind`` 1), under the month it was entered."""
    expenses = ledger.filter((F.col("amount") < 0) & F.col("category").isNotNull())
    limits = budgets.filter(F.col("limit_amount") != 0).select(
        "user_id", "category", F.col("month").alias("_mkey"), "limit_amount"
    )
    is_trigger = F.lit(True) if triggers is None else F.coalesce(triggers, F.lit(False))
    records = F.array(
        F.struct(month_of(F.col("date")).alias("_mkey"), (-F.col("amount")).alias("_amt"), F.lit(0).alias("_kind")),
        F.struct(month_of(F.col("created_at")).alias("_mkey"), F.lit(0).cast(MONEY).alias("_amt"),
                 F.lit(1).alias("_kind")),
    )
    return (
        expenses.select("id", "user_id", "category", "created_at", is_trigger.alias("_trig"),
                        F.explode(records).alias("_r"))
        .select("id", "user_id", "category", "created_at", "_trig", "_r.*")
        .filter((F.col("_kind") == 0) | F.col("_trig"))
        .join(limits, KEYS)
        .withColumn("_cday", F.to_date("created_at"))
    )


def replay_alerts(records: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """The alerts that ``records`` (see budget_records) raise in entry order, given what
    was spent and sent before them (``opening``, columns of OPENING)."""
    # Days sort with null first: what has no entry time counts before all else.
    daily = records.groupBy(*KEYS, "_cday").agg(F.sum("_amt").alias("_day_amt"))
    before = Window.partitionBy(*KEYS).orderBy(F.asc_nulls_first("_cday")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = daily.select(*KEYS, "_cday", F.coalesce(F.sum("_day_amt").over(before), F.lit(0)).alias("_offset"))
    sent = F.lit(False)
    if opening is not None:
        known = opening.select("user_id", "category", F.col("month").alias("_mkey"), F.col("spent").alias("_open"), "sent")
        offsets = offsets.join(known, KEYS, "left").withColumn("_offset", F.col("_offset") + F.coalesce("_open", F.lit(0)))
    running = Window.partitionBy(*KEYS, "_cday").orderBy("created_at", "id", "_kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    replay = (
        records.join(offsets, [*KEYS, "_cday"])
        .withColumn("spent", money(F.col("_offset") + F.sum("_amt").over(running)))
        .filter(F.col("_kind") == 1)
        .withColumn("_pct", wide_percent(F.col("spent"), F.col("limit_amount")))
        .withColumn("_order", F.struct("created_at", "id"))
    )
    day = Window.partitionBy(*KEYS, "_cday")
    order, free = F.col("_order"), F.lit(True)
    alert_type = F.lit(None).cast("string")
    for level, least in ((EXCEEDED, 100), (CRITICAL, 90), (WARNING, 80)):
        reached = (F.col("_pct") >= least) & free
        if opening is not None:
            same = F.struct(F.col("_cday").alias("day"), F.lit(level).alias("alert_type"))
            sent = F.coalesce(F.array_contains("sent", same), F.lit(False))
        replay = replay.withColumn(f"_{level}", F.min(F.when(reached & ~sent, order)).over(day))
        free = free & ~order.eqNullSafe(F.col(f"_{level}"))
        alert_type = F.coalesce(alert_type, F.when(order == F.col(f"_{level}"), F.lit(level)))
    return (
        replay.withColumn("alert_type", alert_type)
        .filter(F.col("alert_type").isNotNull())
        .select(
            F.col("id").alias("transaction_id"), "user_id", "category", "alert_type",
            F.col("_pct").cast("double").alias("percentage"), "spent", "limit_amount", "created_at",
        )
    )


def budget_alerts(ledger: DataFrame, budgets: DataFrame, triggers: Column | None = None) -> DataFrame:
    """Replay the ledger and raise the budget alerts each expense would trigger.

    Each expense counts toward the month of its ``date``; it triggers a check
    against the budget of the month it was entered (``created_at``).  Within
    (user, category, entry day) the first row at >= 100% raises
    ``budget_exceeded``, the first other row at >= 90% ``budget_critical`` and
    the first remaining row at >= 80% ``budget_warning``.  Expenses without an
    entry time raise none and count as entered before all others.  ``triggers``
    limits which expenses raise alerts (all by default); all of them count as spend.
    """
    return replay_alerts(budget_records(ledger, budgets, triggers))


def alert_rows(raised: DataFrame, alerts: DataFrame) -> DataFrame:
    """Turn raised budget alerts into unread rows of the alerts table.

    New ids are the current maximum id plus the triggering transaction id, so
    they are unique and the same on a rerun."""
    max_id = alerts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id"))
    label = (
        F.when(F.col("alert_type") == EXCEEDED, F.lit("exceeded!"))
        .when(F.col("alert_type") == CRITICAL, F.lit("critical"))
        .otherwise(F.lit("warning"))
    )
    return raised.crossJoin(max_id).select(
        (F.col("_max_id") + F.col("transaction_id")).alias("id"),
        "user_id",
        "alert_type",
        "category",
        F.concat_ws(" ", F.col("category"), F.lit("budget"), label).alias("title"),
        F.format_string(
            "Spent %s%% of your %s budget for this month.",
            F.col("percentage").cast("decimal(10,2)").cast("string"), F.col("category"),
        ).alias("message"),
        "percentage",
        F.to_json(F.struct(F.col("spent"), F.col("limit_amount").alias("limit"))).alias("data"),
        F.lit(False).alias("is_read"),
        "created_at",
    )


def append_alerts(alerts: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The alerts table with ``new_rows`` appended (columns in table order)."""
    return alerts.unionByName(new_rows.select(*alerts.columns))


def run_unread_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return unread_alerts(Tables(spark, base_dir).alerts)


def run_unread_alert_count(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return unread_alert_count(t.users, t.alerts)


def run_recent_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return recent_alerts(Tables(spark, base_dir).alerts)


def run_dedup_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup_alerts(Tables(spark, base_dir).alerts)


def run_apply_alert_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    table = ChangeRun(spark, "alert-actions").write("alerts", apply_alert_actions(t.alerts, t.alert_actions))
    return table.select("id", "user_id", "alert_type", "category", "is_read", "created_at")


def run_budget_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    run = ChangeRun(spark, "budget-alerts")
    raised = run.write("raised", budget_alerts(t.ledger, t.budgets))
    run.write("alerts_appended", alert_rows(raised, t.alerts))
    return raised


UNREAD_ALERTS_SQL = """
SELECT id, user_id, alert_type, category, percentage, created_at,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER)
         AS position
FROM alerts WHERE is_read = false
"""

UNREAD_ALERT_COUNT_SQL = """
SELECT u.id AS user_id, CAST(count(a.id) AS BIGINT) AS unread
FROM users u LEFT JOIN alerts a ON a.user_id = u.id AND a.is_read = false
GROUP BY u.id
"""

RECENT_ALERTS_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, id, alert_type, category, is_read, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS rank FROM alerts)
WHERE rank <= 50
"""

DEDUP_ALERTS_SQL = """
SELECT a.id, a.user_id, a.alert_type, a.category, a.created_at FROM alerts a
WHERE a.category IS NULL OR NOT EXISTS (
  SELECT 1 FROM alerts b WHERE b.id < a.id AND b.user_id = a.user_id AND b.alert_type = a.alert_type
    AND b.category = a.category AND CAST(b.created_at AS DATE) = CAST(a.created_at AS DATE))
"""

APPLY_ALERT_ACTIONS_SQL = """
SELECT a.id, a.user_id, a.alert_type, a.category,
       CASE WHEN EXISTS (SELECT 1 FROM alert_actions x WHERE x.action = 'read' AND x.alert_id = a.id
                           AND x.user_id = a.user_id)
              OR EXISTS (SELECT 1 FROM alert_actions x WHERE x.action = 'read_all'
                           AND x.user_id = a.user_id AND x.acted_at >= a.created_at)
            THEN true ELSE a.is_read END AS is_read,
       a.created_at
FROM alerts a
WHERE NOT EXISTS (SELECT 1 FROM alert_actions x WHERE x.action = 'delete' AND x.alert_id = a.id
                    AND x.user_id = a.user_id)
"""

BUDGET_ALERTS_SQL = f"""
WITH e AS (SELECT * FROM ledger WHERE amount < 0 AND category IS NOT NULL),
t AS (
  SELECT e.id, e.user_id, e.category, e.created_at, b.limit_amount, b.month AS m
  FROM e JOIN budgets b ON b.user_id = e.user_id AND b.category = e.category
   AND b.month = strftime(e.created_at, '%Y-%m')
  WHERE b.limit_amount <> 0),
s AS (
  SELECT t.*, CAST((SELECT sum(-x.amount) FROM e x
     WHERE x.user_id = t.user_id AND x.category = t.category AND strftime(x.date, '%Y-%m') = t.m
       AND (x.created_at IS NULL OR x.created_at < t.created_at OR (x.created_at = t.created_at AND x.id <= t.id)))
     AS DECIMAL(18,2)) AS spent
  FROM t),
p AS (
  SELECT *, {sql_pct('coalesce(spent, 0)', 'limit_amount')} AS pct,
         row_number() OVER (PARTITION BY user_id, category, CAST(created_at AS DATE)
                            ORDER BY created_at, id) AS rn
  FROM s),
x AS (SELECT *, min(rn) FILTER (WHERE pct >= 100)
          OVER (PARTITION BY user_id, category, CAST(created_at AS DATE)) AS ex FROM p),
c AS (SELECT *, min(rn) FILTER (WHERE pct >= 90 AND rn <> coalesce(ex, -1))
          OVER (PARTITION BY user_id, category, CAST(created_at AS DATE)) AS cr FROM x),
w AS (SELECT *, min(rn) FILTER (WHERE pct >= 80 AND rn <> coalesce(ex, -1) AND rn <> coalesce(cr, -1))
          OVER (PARTITION BY user_id, category, CAST(created_at AS DATE)) AS wa FROM c)
SELECT id AS transaction_id, user_id, category,
       CASE WHEN rn = ex THEN 'budget_exceeded' WHEN rn = cr THEN 'budget_critical' ELSE 'budget_warning' END
         AS alert_type,
       CAST(pct AS DOUBLE) AS percentage, CAST(coalesce(spent, 0) AS DECIMAL(18,2)) AS spent,
       limit_amount, created_at
FROM w WHERE rn = ex OR rn = cr OR rn = wa
"""
