"""Platform-wide metrics and trends across all users.

Every metric is one or two aggregations over the ledger with map-side partial
aggregation; results are a handful of rows.  The "spending" reports take a
``side``: ``income`` (rows with amount > 0; the long-standing default of
these reports) or ``expense`` (magnitudes of rows with amount < 0).  The registered jobs return both sides under a ``side``
column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlens import DEFAULT_AS_OF, DEFAULT_DAYS, DEFAULT_MONTH
from coinlens.functions.dates import as_date, in_month, month_of, shift_month
from coinlens.functions.money import MONEY, PERCENT, RATE, mean_money, money, percent, sum_money
from coinlens.functions.duckdb_sql import sql_pct, sql_round2
from coinlens.sources.tables import Tables

SIDES = ("income", "expense")


def sided(ledger: DataFrame, sides: tuple[str, ...] = SIDES) -> DataFrame:
    """Ledger rows tagged with their ``side`` and positive ``value``, in one pass
    for any set of sides (zero amounts belong to neither)."""
    for side in sides:
        if side not in SIDES:
            raise ValueError(f"side must be income or expense, not {side!r}")
    side = F.when(F.col("amount") > 0, F.lit("income")).when(F.col("amount") < 0, F.lit("expense"))
    return (
        ledger.withColumn("side", side)
        .filter(F.col("side").isin(list(sides)))
        .withColumn("value", F.abs(F.col("amount")))
    )


def _one_side(fn, ledger: DataFrame, side: str, *args) -> DataFrame:
    return fn(sided(ledger, (side,)), *args).drop("side")


def total_users(users: DataFrame) -> DataFrame:
    return users.agg(F.count(F.lit(1)).alias("total_users"))


def active_users(users: DataFrame, ledger: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Distinct users with rows dated on or after ``as_of - days`` (no upper bound)."""
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    active = ledger.filter(F.col("date") >= F.lit(cutoff)).agg(
        F.count_distinct("user_id").alias("active_users")
    )
    total = total_users(users)
    return active.crossJoin(total).select(
        "active_users",
        "total_users",
        F.coalesce(F.try_divide(F.col("active_users") * 100.0, F.col("total_users")), F.lit(0.0)).alias(
            "activity_rate"
        ),
    )


def active_users_approx(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active users per calendar month (HyperLogLog++)."""
    return (
        ledger.select("user_id", month_of(F.col("date")).alias("month"))
        .groupBy("month")
        .agg(F.approx_count_distinct("user_id", rsd).alias("active_users"))
    )


def avg_monthly_spending(ledger: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Mean per-user total of ``month``: signed net, and expense magnitude."""
    rows = ledger.filter(in_month(F.col("date"), month)).select("user_id", "amount")
    net = rows.groupBy("user_id").agg(F.sum("amount").alias("t"))
    exp = rows.filter(F.col("amount") < 0).groupBy("user_id").agg(F.sum(-F.col("amount")).alias("t"))

    def mean_of(df: DataFrame, side: str) -> DataFrame:
        return df.agg(F.sum("t").alias("s"), F.count(F.lit(1)).alias("n")).select(
            F.lit(side).alias("side"),
            F.coalesce(mean_money(F.col("s"), F.col("n")), F.lit(0).cast(MONEY)).alias("value"),
        )

    return mean_of(net, "net").unionByName(mean_of(exp, "expense"))


def avg_savings_rate(ledger: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Mean of this month's positive per-user savings rates (2 decimals, 0 if none)."""
    rows = ledger.filter(in_month(F.col("date"), month)).select("user_id", "amount")
    per_user = rows.groupBy("user_id").agg(
        sum_money(F.when(F.col("amount") > 0, F.col("amount"))).alias("income"),
        sum_money(F.when(F.col("amount") < 0, -F.col("amount"))).alias("expense"),
    )
    rate = F.when(
        F.col("income") > 0,
        F.try_divide((F.col("income") - F.col("expense")).cast("decimal(22,2)") * 100, F.col("income").cast("decimal(22,2)")),
    ).otherwise(F.lit(0))
    return per_user.select(rate.alias("rate")).agg(
        F.coalesce(
            F.round(F.avg(F.when(F.col("rate") > 0, F.col("rate"))), 2), F.lit(0)
        ).cast(PERCENT).alias("value")
    )


def _distribution(rows: DataFrame) -> DataFrame:
    per_cat = rows.groupBy("side", "category").agg(
        F.count(F.lit(1)).alias("count"), F.sum("value").alias("_total")
    )
    grand = per_cat.groupBy("side").agg(F.sum("_total").alias("_grand"))
    return (
        per_cat.join(grand, "side")
        .filter(F.col("category").isNotNull())
        .select(
            "side",
            "category",
            "count",
            money(F.col("_total")).alias("total"),
            mean_money(F.col("_total"), F.col("count")).alias("mean"),
            percent(F.col("_total"), F.col("_grand")).alias("share"),
        )
    )


def category_distribution(ledger: DataFrame, side: str = "income") -> DataFrame:
    """Per non-null category: count, total, mean and share of the side total.

    The side total includes rows without a category."""
    return _one_side(_distribution, ledger, side)


def _highlights(rows: DataFrame) -> DataFrame:
    top = F.struct(-F.col("total"), F.col("category"))
    named = _distribution(rows).groupBy("side").agg(
        F.min_by(F.col("category"), top).alias("top_category"),
        F.min_by(F.col("share"), top).alias("top_share"),
        F.count(F.lit(1)).alias("categories"),
        F.sum("mean").alias("_sum_means"),
    )
    # a side whose rows all lack a category has a row too
    return rows.select("side").distinct().join(named, "side", "left").select(
        "side", "top_category", "top_share", F.coalesce("categories", F.lit(0)).cast("bigint").alias("categories"),
        mean_money(F.col("_sum_means"), F.col("categories")).alias("mean_of_means"),
    )


def category_highlights(ledger: DataFrame, side: str = "income") -> DataFrame:
    """Largest category and its share, number of categories, mean of category means."""
    return _one_side(_highlights, ledger, side)


def _growth(rows: DataFrame, month: str) -> DataFrame:
    previous = shift_month(month, -1)
    in_window = rows.filter(in_month(F.col("date"), previous) | in_month(F.col("date"), month))
    per_cat = in_window.withColumn("_m", month_of(F.col("date"))).groupBy("side", "category").agg(
        F.sum(F.when(F.col("_m") == month, F.col("value"))).alias("_cur"),
        F.sum(F.when(F.col("_m") == previous, F.col("value"))).alias("_prev"),
    ).filter(F.col("_cur").isNotNull())
    prev = F.coalesce(F.col("_prev"), F.lit(0))
    raw = F.when(
        prev > 0, F.try_divide((F.col("_cur") - prev).cast("decimal(22,2)") * 100, prev.cast("decimal(22,2)"))
    )
    return per_cat.select(
        "side",
        "category",
        money(F.col("_cur")).alias("current"),
        money(prev).alias("previous"),
        F.coalesce(F.round(raw, 2), F.lit(100)).alias("growth"),
        F.when(F.coalesce(raw, F.lit(100)) > 0, "increasing").otherwise("decreasing").alias("status"),
    )


def _growth_rows(rows: DataFrame, month: str) -> DataFrame:
    return _growth(rows, month).withColumn("growth", F.col("growth").try_cast(RATE))


def category_growth(ledger: DataFrame, month: str = DEFAULT_MONTH, side: str = "income") -> DataFrame:
    """Per category with rows in ``month``: this and last calendar month's totals
    and the growth between them (100 when there was nothing before, null when it is too
    large for its column)."""
    return _one_side(_growth_rows, ledger, side, month)


def _top_growing(rows: DataFrame, month: str, k: int) -> DataFrame:
    w = Window.partitionBy("side").orderBy(F.col("growth").desc(), F.col("category").asc_nulls_last())
    return (
        _growth(rows, month)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("side", "rank", "category", F.col("growth").try_cast(RATE).alias("growth"))
    )


def top_growing_categories(
    ledger: DataFrame, month: str = DEFAULT_MONTH, side: str = "income", k: int = 5
) -> DataFrame:
    """The k categories with the highest growth (ties: category, nulls last)."""
    return _one_side(_top_growing, ledger, side, month, k)


def _seasonal(rows: DataFrame, month_of_year: int) -> DataFrame:
    yearly = rows.filter(F.month("date") == month_of_year).groupBy(
        "side", "category", F.year("date").alias("_year")
    ).agg(F.sum("value").alias("_total"))
    return yearly.groupBy("side", "category").agg(
        F.sum("_total").alias("_sum"), F.count(F.lit(1)).alias("years"), F.max("_total").alias("_peak")
    ).select(
        "side",
        "category",
        mean_money(F.col("_sum"), F.col("years")).alias("mean"),
        money(F.col("_peak")).alias("peak"),
        "years",
    )


def seasonal_trends(ledger: DataFrame, month_of_year: int = 12, side: str = "income") -> DataFrame:
    """For one month of the year: mean and peak of each category's yearly totals."""
    return _one_side(_seasonal, ledger, side, month_of_year)


def user_retention(ledger: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Users active in [as_of-2d, as_of-d] and how many are active again in
    [as_of-d, as_of]; the boundary day belongs to both periods."""
    end = as_date(as_of)
    mid = end - dt.timedelta(days=days)
    start = end - dt.timedelta(days=2 * days)
    per_user = (
        ledger.filter(F.col("date").between(F.lit(start), F.lit(end)))
        .groupBy("user_id")
        .agg(
            F.bool_or(F.col("date") <= F.lit(mid)).alias("_prev"),
            F.bool_or(F.col("date") >= F.lit(mid)).alias("_cur"),
        )
    )
    counts = per_user.agg(
        F.count_if("_prev").alias("previous_active"),
        F.count_if(F.col("_prev") & F.col("_cur")).alias("retained"),
    )
    return counts.select(
        "previous_active", "retained", percent(F.col("retained"), F.col("previous_active")).alias("rate")
    )


def daily_activity(ledger: DataFrame) -> DataFrame:
    """Who has ledger rows on each day: ``date, bucket, users``, a bitmap of user ids.

    A bitmap holds 32,768 ids, so a day takes about a bit per user, whatever the number
    of rows, and any period's distinct users follow from it without the ledger."""
    rows = ledger.groupBy("date", F.bitmap_bucket_number("user_id").alias("bucket"))
    return rows.agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users"))


def _users_in(daily: DataFrame, periods: dict[str, Column]) -> DataFrame:
    """One row with the number of distinct users in each of ``periods``."""
    buckets = daily.groupBy("bucket").agg(
        *[F.bitmap_or_agg(F.when(when, F.col("users"))).alias(name) for name, when in periods.items()]
    )
    return buckets.agg(*[F.coalesce(F.sum(F.bitmap_count(name)), F.lit(0)).alias(name) for name in periods])


def activity_and_retention(
    users: DataFrame, daily: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """``activity, retention``: the rows of active_users and user_retention in one, from
    ``daily``, the table of daily_activity."""
    end, mid, start = (as_date(as_of) - dt.timedelta(days=n * days) for n in range(3))
    date = F.col("date")
    counts = _users_in(daily, {
        "active_users": date >= F.lit(mid),
        "previous_active": date.between(F.lit(start), F.lit(mid)),
        "current": date.between(F.lit(mid), F.lit(end)),
        "either": date.between(F.lit(start), F.lit(end)),
    })
    retained = F.col("previous_active") + F.col("current") - F.col("either")
    rate = F.coalesce(F.try_divide(F.col("active_users") * 100.0, F.col("total_users")), F.lit(0.0))
    return counts.crossJoin(total_users(users)).select(
        F.struct("active_users", "total_users", rate.alias("activity_rate")).alias("activity"),
        F.struct(
            "previous_active", retained.alias("retained"), percent(retained, F.col("previous_active")).alias("rate")
        ).alias("retention"),
    )


def retention_cohorts(users: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per sign-up month and months since, how many of its users have ledger rows.

    The ledger is first reduced to a row per user and active month.  Months
    before the sign-up and users without a sign-up time don't count."""
    def month_number(date: str) -> Column:
        return F.year(date) * 12 + F.month(date)

    members = users.filter(F.col("created_at").isNotNull()).select(
        F.col("id").alias("user_id"), month_of(F.col("created_at")).alias("cohort"),
        month_number("created_at").alias("_joined"),
    )
    sizes = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = ledger.select("user_id", month_number("date").alias("_month")).distinct()
    since = F.col("_month") - F.col("_joined")
    counts = (
        active.join(members, "user_id")
        .filter(since >= 0)
        .groupBy("cohort", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return counts.join(sizes, "cohort").select(
        "cohort", "months_since", "cohort_size", "active_users",
        percent(F.col("active_users"), F.col("cohort_size"), out=T.DecimalType(5, 2)).alias("rate"),
    )


def _spikes(rows: DataFrame, k: int) -> DataFrame:
    rows = rows.filter(F.col("category").isNotNull()).select("side", "id", "user_id", "category", "value", "date")
    w = Window.partitionBy("side", "user_id", "category").orderBy(F.col("value").desc(), F.col("id").asc())
    top3 = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 3)
    groups = top3.groupBy("side", "user_id", "category").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("value").alias("_sum"),
        F.max("value").alias("_max"),
        F.min_by("date", "_r").alias("date"),
    ).filter(F.col("count") == 3)
    ranked = Window.partitionBy("side").orderBy(
        F.col("_max").desc(), F.col("user_id").asc(), F.col("category").asc()
    )
    return groups.withColumn("rank", F.row_number().over(ranked).cast("int")).filter(F.col("rank") <= k).select(
        "side",
        "rank",
        "user_id",
        "category",
        "count",
        mean_money(F.col("_sum"), F.col("count")).alias("mean"),
        money(F.col("_max")).alias("max"),
        "date",
    )


def spending_spikes(ledger: DataFrame, side: str = "income", k: int = 10) -> DataFrame:
    """Groups (user, category) with the largest single amounts.

    Top three values per group and then the k groups with the largest maximum
    per side; both cut-offs are group limits applied before the shuffle."""
    return _one_side(_spikes, ledger, side, k)


def category_distribution_both(ledger: DataFrame) -> DataFrame:
    return _distribution(sided(ledger))


def category_highlights_both(ledger: DataFrame) -> DataFrame:
    return _highlights(sided(ledger))


def category_growth_both(ledger: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    return _growth_rows(sided(ledger), month)


def top_growing_categories_both(ledger: DataFrame, month: str = DEFAULT_MONTH, k: int = 5) -> DataFrame:
    return _top_growing(sided(ledger), month, k)


def seasonal_trends_both(ledger: DataFrame, month_of_year: int = 12) -> DataFrame:
    return _seasonal(sided(ledger), month_of_year)


def spending_spikes_both(ledger: DataFrame, k: int = 10) -> DataFrame:
    return _spikes(sided(ledger), k)


def run_total_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_users(Tables(spark, base_dir).users)


def run_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return active_users(t.users, t.ledger)


def run_active_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_users_approx(Tables(spark, base_dir).ledger)


def run_avg_monthly_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_monthly_spending(Tables(spark, base_dir).ledger)


def run_avg_savings_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_savings_rate(Tables(spark, base_dir).ledger)


def run_category_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_distribution_both(Tables(spark, base_dir).ledger)


def run_category_highlights(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_highlights_both(Tables(spark, base_dir).ledger)


def run_category_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_growth_both(Tables(spark, base_dir).ledger, DEFAULT_MONTH)


def run_top_growing_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_growing_categories_both(Tables(spark, base_dir).ledger, DEFAULT_MONTH)


def run_seasonal_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonal_trends_both(Tables(spark, base_dir).ledger, int(DEFAULT_MONTH[5:7]))


def run_user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_retention(Tables(spark, base_dir).ledger)


def run_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return retention_cohorts(t.users, t.ledger)


def run_spending_spikes(spark: SparkSession, base_dir: str) -> DataFrame:
    return spending_spikes_both(Tables(spark, base_dir).ledger)


_CUTOFF = (as_date(DEFAULT_AS_OF) - dt.timedelta(days=DEFAULT_DAYS)).isoformat()
_PREV_START = (as_date(DEFAULT_AS_OF) - dt.timedelta(days=2 * DEFAULT_DAYS)).isoformat()
_PREV_MONTH = shift_month(DEFAULT_MONTH, -1)
_SIDES_SQL = """
  SELECT 'income' AS side, category, user_id, id, date, amount AS value FROM ledger WHERE amount > 0
  UNION ALL
  SELECT 'expense' AS side, category, user_id, id, date, -amount AS value FROM ledger WHERE amount < 0"""

TOTAL_USERS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_users FROM users"

ACTIVE_USERS_SQL = f"""
SELECT CAST(a AS BIGINT) AS active_users, CAST(t AS BIGINT) AS total_users,
       CASE WHEN t = 0 THEN 0.0 ELSE 100.0 * a / t END AS activity_rate
FROM (SELECT count(DISTINCT user_id) AS a FROM ledger WHERE date >= DATE '{_CUTOFF}'),
     (SELECT count(*) AS t FROM users)
"""

AVG_MONTHLY_SPENDING_SQL = f"""
WITH r AS (SELECT * FROM ledger WHERE strftime(date, '%Y-%m') = '{DEFAULT_MONTH}'),
n AS (SELECT sum(amount) AS t FROM r GROUP BY user_id),
e AS (SELECT sum(-amount) AS t FROM r WHERE amount < 0 GROUP BY user_id)
SELECT 'net' AS side, CASE WHEN count(*) = 0 THEN CAST(0 AS DECIMAL(18,2))
       ELSE {sql_round2('sum(t)', 'count(*)')} END AS value FROM n
UNION ALL
SELECT 'expense', CASE WHEN count(*) = 0 THEN CAST(0 AS DECIMAL(18,2))
       ELSE {sql_round2('sum(t)', 'count(*)')} END FROM e
"""

AVG_SAVINGS_RATE_SQL = f"""
WITH u AS (
  SELECT user_id, coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS i,
         coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS e
  FROM ledger WHERE strftime(date, '%Y-%m') = '{DEFAULT_MONTH}' GROUP BY user_id),
r AS (SELECT CASE WHEN i > 0 THEN 100.0 * (i - e) / i ELSE 0 END AS rate FROM u)
SELECT CAST(coalesce(round(avg(rate) FILTER (WHERE rate > 0), 2), 0) AS DECIMAL(10,2)) AS value FROM r
"""

CATEGORY_DISTRIBUTION_SQL = f"""
WITH s AS ({_SIDES_SQL}),
c AS (SELECT side, category, count(*) AS n, sum(value) AS total FROM s GROUP BY side, category),
g AS (SELECT side, sum(total) AS grand FROM c GROUP BY side)
SELECT c.side, c.category, CAST(c.n AS BIGINT) AS count, CAST(c.total AS DECIMAL(18,2)) AS total,
       {sql_round2('c.total', 'c.n')} AS mean, {sql_pct('c.total', 'g.grand')} AS share
FROM c JOIN g ON g.side = c.side WHERE c.category IS NOT NULL
"""

CATEGORY_HIGHLIGHTS_SQL = f"""
WITH d AS ({CATEGORY_DISTRIBUTION_SQL})
SELECT side, arg_min(category, (-total, category)) AS top_category,
       arg_min(share, (-total, category)) AS top_share, CAST(count(*) AS BIGINT) AS categories,
       {sql_round2('sum(mean)', 'count(*)')} AS mean_of_means
FROM d GROUP BY side
"""

CATEGORY_GROWTH_SQL = f"""
WITH s AS ({_SIDES_SQL}),
c AS (
  SELECT side, category,
         sum(value) FILTER (WHERE strftime(date, '%Y-%m') = '{DEFAULT_MONTH}') AS cur,
         coalesce(sum(value) FILTER (WHERE strftime(date, '%Y-%m') = '{_PREV_MONTH}'), 0) AS prev
  FROM s GROUP BY side, category)
SELECT side, category, CAST(cur AS DECIMAL(18,2)) AS current, CAST(prev AS DECIMAL(18,2)) AS previous,
       CASE WHEN prev > 0 THEN {sql_pct('cur - prev', 'prev', 'DECIMAL(12,2)')}
            ELSE CAST(100 AS DECIMAL(12,2)) END AS growth,
       CASE WHEN prev = 0 OR cur > prev THEN 'increasing' ELSE 'decreasing' END AS status
FROM c WHERE cur IS NOT NULL
"""

TOP_GROWING_CATEGORIES_SQL = f"""
SELECT side, CAST(rank AS INTEGER) AS rank, category, growth FROM (
  SELECT side, category, growth,
         row_number() OVER (PARTITION BY side ORDER BY growth DESC, category ASC NULLS LAST) AS rank
  FROM ({CATEGORY_GROWTH_SQL})) WHERE rank <= 5
"""

SEASONAL_TRENDS_SQL = f"""
WITH s AS ({_SIDES_SQL}),
y AS (SELECT side, category, year(date) AS yr, sum(value) AS total FROM s
      WHERE month(date) = {int(DEFAULT_MONTH[5:7])} GROUP BY side, category, yr)
SELECT side, category, {sql_round2('sum(total)', 'count(*)')} AS mean,
       CAST(max(total) AS DECIMAL(18,2)) AS peak, CAST(count(*) AS BIGINT) AS years
FROM y GROUP BY side, category
"""

USER_RETENTION_SQL = f"""
WITH p AS (SELECT DISTINCT user_id FROM ledger WHERE date BETWEEN DATE '{_PREV_START}' AND DATE '{_CUTOFF}'),
c AS (SELECT DISTINCT user_id FROM ledger WHERE date BETWEEN DATE '{_CUTOFF}' AND DATE '{DEFAULT_AS_OF}'),
n AS (SELECT (SELECT count(*) FROM p) AS a, (SELECT count(*) FROM p JOIN c USING (user_id)) AS r)
SELECT CAST(a AS BIGINT) AS previous_active, CAST(r AS BIGINT) AS retained, {sql_pct('r', 'a')} AS rate FROM n
"""

SPENDING_SPIKES_SQL = f"""
WITH s AS ({_SIDES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY side, user_id, category ORDER BY value DESC, id) AS rn
      FROM s WHERE category IS NOT NULL),
g AS (SELECT side, user_id, category, count(*) AS n, sum(value) AS total, max(value) AS mx,
             arg_min(date, rn) AS date
      FROM r WHERE rn <= 3 GROUP BY side, user_id, category HAVING count(*) = 3),
k AS (SELECT *, row_number() OVER (PARTITION BY side ORDER BY mx DESC, user_id, category) AS rank FROM g)
SELECT side, CAST(rank AS INTEGER) AS rank, user_id, category, CAST(n AS BIGINT) AS count,
       {sql_round2('total', 'n')} AS mean, CAST(mx AS DECIMAL(18,2)) AS max, date
FROM k WHERE rank <= 10
"""

RETENTION_COHORTS_SQL = f"""
WITH u AS (SELECT id, date_trunc('month', created_at) AS joined FROM users WHERE created_at IS NOT NULL),
s AS (SELECT joined, count(*) AS size FROM u GROUP BY 1),
a AS (SELECT u.joined, CAST(date_diff('month', u.joined, date_trunc('month', l.date)) AS INTEGER) AS months_since,
             count(DISTINCT u.id) AS active
      FROM u JOIN ledger l ON l.user_id = u.id WHERE l.date >= u.joined GROUP BY 1, 2)
SELECT strftime(a.joined, '%Y-%m') AS cohort, months_since, CAST(size AS BIGINT) AS cohort_size,
       CAST(active AS BIGINT) AS active_users, {sql_pct('active', 'size', 'DECIMAL(5,2)')} AS rate
FROM a JOIN s ON s.joined = a.joined
"""
