"""Retail sales panel: daily receipt lines to a monthly shop-item panel with lag,
group-mean, recency and age features, and next-month forecasts.

Each job reads the tables below ``root`` with declared schemas.  The ``*_SQL`` constants
state the same results in plain SQL over the raw tables; the tests compare both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions.scalars import clip, days_in_month, month_of_year, months_since, parse_day_month_year
from foldwise.operators import clean as C
from foldwise.operators import panel as P
from foldwise.operators.encode import label_encode, label_vocabulary
from foldwise.operators.metrics import regression_metrics
from foldwise.operators.relational import active_grid, period_product
from foldwise.operators.train import assemble
from foldwise.sources.tables import read_table, save_stage, stored
from foldwise.workspace import checkpoint_root, join_path, run_dir

KEYS = ["date_block_num", "shop_id", "item_id"]
PAIR = ["shop_id", "item_id"]
# Shop ids that name the same shop twice: the first id of each pair is merged into the second.
DUPLICATE_SHOPS = {0: 57, 1: 58, 10: 11}
MAX_ITEM_COUNT = 1001
MAX_ITEM_PRICE = 100000
LAGS = [1, 2, 3, 6, 12]
FORECAST_MONTH = 34


# ---------------------------------------------------------------- cleaning

def clean_sales(sales: DataFrame) -> DataFrame:
    """Trim outliers (NULL counts and prices go too), repair negative prices with the
    median positive price of the month, shop and item, then merge duplicate shop ids."""
    trimmed = C.trim_outliers(sales, {"item_cnt_day": MAX_ITEM_COUNT, "item_price": MAX_ITEM_PRICE})
    repaired = C.repair_with_median(trimmed, "item_price", KEYS)
    return C.remap_ids(repaired, "shop_id", DUPLICATE_SHOPS).select(*sales.columns)


def clean_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows after outlier trimming, negative-price repair and shop-id merging."""
    return clean_sales(read_table(spark, root, "daily_sales"))


CLEAN_DAILY_SALES_SQL = """
WITH t AS (
  SELECT * FROM daily_sales WHERE item_cnt_day < 1001 AND item_price < 100000
), med AS (
  SELECT date_block_num, shop_id, item_id, median(item_price) AS m
  FROM t WHERE item_price > 0 GROUP BY date_block_num, shop_id, item_id
), r AS (
  SELECT t.date, t.date_block_num, t.shop_id, t.item_id,
         CASE WHEN t.item_price < 0 THEN med.m ELSE t.item_price END AS item_price,
         t.item_cnt_day
  FROM t LEFT JOIN med ON med.date_block_num = t.date_block_num
                      AND med.shop_id = t.shop_id AND med.item_id = t.item_id
)
SELECT date, date_block_num,
       CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 ELSE shop_id END AS shop_id,
       item_id, item_price, item_cnt_day
FROM r WHERE item_price IS NOT NULL
"""


def dedupe_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct daily row (NULL equal to NULL) with its number of copies."""
    sales = read_table(spark, root, "daily_sales")
    return sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("copies"))


DEDUPE_DAILY_SALES_SQL = """
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, count(*) AS copies
FROM daily_sales GROUP BY ALL
"""


def _failure_reason(sales: DataFrame) -> F.Column:
    d = parse_day_month_year("date")
    return (F.when(F.col("item_price").isNull() | F.col("item_cnt_day").isNull(), F.lit("null_value"))
            .when(d.isNull(), F.lit("bad_date"))
            .when(F.col("date_block_num") != months_since(d, 2013, 1), F.lit("month_mismatch"))
            .when(F.col("item_cnt_day") >= MAX_ITEM_COUNT, F.lit("count_outlier"))
            .when(F.col("item_price") >= MAX_ITEM_PRICE, F.lit("price_outlier"))
            .when(F.col("item_price") < 0, F.lit("negative_price")))


def validate_daily_sales(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Check raw daily rows; write valid rows and quarantined rows (with the first failing
    rule) to two tables, and return the quarantine table."""
    out_dir = out_dir or run_dir(spark, "validate_daily_sales")
    sales = read_table(spark, root, "daily_sales")
    tagged = sales.withColumn("reason", _failure_reason(sales))
    # One tagged pass feeds both outputs: the quarantine is written first, and valid rows
    # are the complement of the same rule expression.
    save_stage(tagged.where(F.col("reason").isNotNull()), join_path(out_dir, "quarantine"))
    save_stage(tagged.where(F.col("reason").isNull()).drop("reason"), join_path(out_dir, "valid"))
    return spark.read.parquet(join_path(out_dir, "quarantine"))


VALIDATE_DAILY_SALES_SQL = """
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}')
                 THEN try_strptime(date, '%d.%m.%Y') END AS d
  FROM daily_sales
), r AS (
  SELECT *, CASE
    WHEN item_price IS NULL OR item_cnt_day IS NULL THEN 'null_value'
    WHEN d IS NULL THEN 'bad_date'
    WHEN date_block_num <> (year(d) - 2013) * 12 + month(d) - 1 THEN 'month_mismatch'
    WHEN item_cnt_day >= 1001 THEN 'count_outlier'
    WHEN item_price >= 100000 THEN 'price_outlier'
    WHEN item_price < 0 THEN 'negative_price' END AS reason
  FROM p
)
SELECT date, date_block_num, shop_id, item_id, item_price, item_cnt_day, reason
FROM r WHERE reason IS NOT NULL
"""


# ---------------------------------------------------------------- monthly grids

def monthly_totals(clean: DataFrame) -> DataFrame:
    """Units and revenue per month, shop and item (partial aggregation before the shuffle)."""
    return clean.groupBy(*KEYS).agg(
        F.sum("item_cnt_day").alias("_units"),
        F.sum(F.col("item_price") * F.col("item_cnt_day")).alias("_revenue"),
    )


def stored_totals(clean: DataFrame) -> DataFrame:
    """:func:`monthly_totals` written once to the checkpoint folder, so that grids take their shops,
    items and units from it and daily rows are read once."""
    checkpoint_root(clean.sparkSession)
    return monthly_totals(clean).checkpoint()


def active_monthly_grid(clean: DataFrame, items: DataFrame) -> DataFrame:
    """Per month: shops active that month x items sold that month, with clipped units,
    revenue and the item's category."""
    totals = stored_totals(clean)
    grid = active_grid(totals, "date_block_num", "shop_id", "item_id")
    out = (grid.join(totals, KEYS, "left")
           .join(items.select("item_id", "item_category_id"), "item_id", "left"))
    return out.select(
        *KEYS, "item_category_id",
        clip(F.coalesce(F.col("_units"), F.lit(0.0)), 0.0, 20.0).alias("item_cnt_month"),
        F.coalesce(F.col("_revenue"), F.lit(0.0)).alias("revenue"),
    )


def _grid(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_sales(read_table(spark, root, "daily_sales"))
    return active_monthly_grid(clean, read_table(spark, root, "item_catalog"))


def monthly_shop_item_totals(spark: SparkSession, root: str) -> DataFrame:
    """Active monthly grid with summed units clipped to [0, 20] and revenue."""
    return _grid(spark, root)


MONTHLY_SHOP_ITEM_TOTALS_SQL = f"""
WITH clean AS ({CLEAN_DAILY_SALES_SQL}),
shops AS (SELECT DISTINCT date_block_num, shop_id FROM clean),
items AS (SELECT DISTINCT date_block_num, item_id FROM clean),
sums AS (
  SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS units,
         sum(item_price * item_cnt_day) AS revenue
  FROM clean GROUP BY date_block_num, shop_id, item_id
)
SELECT s.date_block_num, s.shop_id, i.item_id, c.item_category_id,
       least(greatest(coalesce(x.units, 0), 0), 20) AS item_cnt_month,
       coalesce(x.revenue, 0) AS revenue
FROM shops s
JOIN items i ON i.date_block_num = s.date_block_num
LEFT JOIN sums x ON x.date_block_num = s.date_block_num AND x.shop_id = s.shop_id AND x.item_id = i.item_id
LEFT JOIN item_catalog c ON c.item_id = i.item_id
"""


def full_monthly_grid(spark: SparkSession, root: str, months: int = 34) -> DataFrame:
    """Every month x every shop seen in cleaned rows x every catalogue item, with the
    unclipped monthly units (0 where nothing was sold)."""
    totals = stored_totals(clean_sales(read_table(spark, root, "daily_sales")))
    items = read_table(spark, root, "item_catalog").select("item_id").distinct()
    shops = totals.select("shop_id").distinct()
    month_seq = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("date_block_num")
    shop_months = shops.select("shop_id", month_seq)
    item_months = items.select("item_id", month_seq)
    grid = period_product(item_months, shop_months, "date_block_num", "item_id")
    return grid.join(totals, KEYS, "left").select(
        *KEYS, F.coalesce(F.col("_units"), F.lit(0.0)).alias("item_cnt_month"))


FULL_MONTHLY_GRID_SQL = f"""
WITH clean AS ({CLEAN_DAILY_SALES_SQL}),
months AS (SELECT CAST(range AS INTEGER) AS date_block_num FROM range(0, 34)),
shops AS (SELECT DISTINCT shop_id FROM clean),
sums AS (SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS units
         FROM clean GROUP BY date_block_num, shop_id, item_id)
SELECT m.date_block_num, s.shop_id, i.item_id, coalesce(x.units, 0) AS item_cnt_month
FROM months m CROSS JOIN shops s CROSS JOIN (SELECT DISTINCT item_id FROM item_catalog) i
LEFT JOIN sums x ON x.date_block_num = m.date_block_num AND x.shop_id = s.shop_id AND x.item_id = i.item_id
"""


def monthly_unit_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-on-month change of units per shop-item on the full grid (0 in month 0)."""
    grid = full_monthly_grid(spark, root)
    return P.period_diff(grid, PAIR, "date_block_num", "item_cnt_month", "unit_change").select(
        *KEYS, "unit_change")


MONTHLY_UNIT_CHANGE_SQL = f"""
WITH g AS ({FULL_MONTHLY_GRID_SQL})
SELECT g.date_block_num, g.shop_id, g.item_id,
       coalesce(g.item_cnt_month - p.item_cnt_month, 0) AS unit_change
FROM g LEFT JOIN g p ON p.shop_id = g.shop_id AND p.item_id = g.item_id
                    AND p.date_block_num = g.date_block_num - 1
"""


# ---------------------------------------------------------------- panel features

def sales_period_lags(spark: SparkSession, root: str) -> DataFrame:
    """Units of the same shop-item exactly 1, 2, 3, 6 and 12 months earlier (NULL when
    that month has no grid row)."""
    grid = _grid(spark, root)
    return P.period_lags(grid, PAIR, "date_block_num", "item_cnt_month", LAGS, prefix="lag_").select(
        *KEYS, *[f"lag_{k}" for k in LAGS])


SALES_PERIOD_LAGS_SQL = f"""
WITH g AS ({MONTHLY_SHOP_ITEM_TOTALS_SQL})
SELECT g.date_block_num, g.shop_id, g.item_id,
       l1.item_cnt_month AS lag_1, l2.item_cnt_month AS lag_2, l3.item_cnt_month AS lag_3,
       l6.item_cnt_month AS lag_6, l12.item_cnt_month AS lag_12
FROM g
LEFT JOIN g l1 ON l1.shop_id = g.shop_id AND l1.item_id = g.item_id AND l1.date_block_num = g.date_block_num - 1
LEFT JOIN g l2 ON l2.shop_id = g.shop_id AND l2.item_id = g.item_id AND l2.date_block_num = g.date_block_num - 2
LEFT JOIN g l3 ON l3.shop_id = g.shop_id AND l3.item_id = g.item_id AND l3.date_block_num = g.date_block_num - 3
LEFT JOIN g l6 ON l6.shop_id = g.shop_id AND l6.item_id = g.item_id AND l6.date_block_num = g.date_block_num - 6
LEFT JOIN g l12 ON l12.shop_id = g.shop_id AND l12.item_id = g.item_id AND l12.date_block_num = g.date_block_num - 12
"""

GROUP_MEANS = {
    "month": [],
    "item": ["item_id"],
    "shop": ["shop_id"],
    "category": ["item_category_id"],
    "shop_category": ["shop_id", "item_category_id"],
}


def lagged_group_mean_units(spark: SparkSession, root: str) -> DataFrame:
    """Previous month's mean clipped units per month, item, shop, category and
    shop-category, attached only where the pair had a grid row the month before."""
    # Six consumers read the grid (the rows and five group means): build it once in the
    # shared checkpoint folder instead of re-running the cleaning for each.
    checkpoint_root(spark)
    grid = _grid(spark, root).checkpoint()
    out = P.lagged_group_means(grid, PAIR, "date_block_num", "item_cnt_month", GROUP_MEANS)
    return out.select(*KEYS, *[f"{g}_mean_lag_1" for g in GROUP_MEANS])


LAGGED_GROUP_MEAN_UNITS_SQL = f"""
WITH g AS ({MONTHLY_SHOP_ITEM_TOTALS_SQL}),
mm AS (SELECT date_block_num, avg(item_cnt_month) AS v FROM g GROUP BY date_block_num),
mi AS (SELECT date_block_num, item_id, avg(item_cnt_month) AS v FROM g GROUP BY date_block_num, item_id),
ms AS (SELECT date_block_num, shop_id, avg(item_cnt_month) AS v FROM g GROUP BY date_block_num, shop_id),
mc AS (SELECT date_block_num, item_category_id, avg(item_cnt_month) AS v FROM g GROUP BY date_block_num, item_category_id),
msc AS (SELECT date_block_num, shop_id, item_category_id, avg(item_cnt_month) AS v
        FROM g GROUP BY date_block_num, shop_id, item_category_id)
SELECT g.date_block_num, g.shop_id, g.item_id,
       CASE WHEN p.item_id IS NOT NULL THEN mm.v END AS month_mean_lag_1,
       CASE WHEN p.item_id IS NOT NULL THEN mi.v END AS item_mean_lag_1,
       CASE WHEN p.item_id IS NOT NULL THEN ms.v END AS shop_mean_lag_1,
       CASE WHEN p.item_id IS NOT NULL THEN mc.v END AS category_mean_lag_1,
       CASE WHEN p.item_id IS NOT NULL THEN msc.v END AS shop_category_mean_lag_1
FROM g
LEFT JOIN g p ON p.shop_id = g.shop_id AND p.item_id = g.item_id AND p.date_block_num = g.date_block_num - 1
LEFT JOIN mm ON mm.date_block_num = p.date_block_num
LEFT JOIN mi ON mi.date_block_num = p.date_block_num AND mi.item_id = p.item_id
LEFT JOIN ms ON ms.date_block_num = p.date_block_num AND ms.shop_id = p.shop_id
LEFT JOIN mc ON mc.date_block_num = p.date_block_num AND mc.item_category_id = p.item_category_id
LEFT JOIN msc ON msc.date_block_num = p.date_block_num AND msc.shop_id = p.shop_id
             AND msc.item_category_id = p.item_category_id
"""


def _recency(grid: DataFrame) -> DataFrame:
    sold = F.col("item_cnt_month") > 0
    out = P.periods_since_last(grid, PAIR, "date_block_num", sold, "pair_months_since_sale")
    return P.item_periods_since_last(out, "item_id", "date_block_num", sold, "item_months_since_sale")


def months_since_last_sale(spark: SparkSession, root: str) -> DataFrame:
    """Months since the pair, and since the item in any shop, last had positive units
    before the row's month; -1 if never."""
    return _recency(_grid(spark, root)).select(*KEYS, "pair_months_since_sale", "item_months_since_sale")


MONTHS_SINCE_LAST_SALE_SQL = f"""
WITH g AS ({MONTHLY_SHOP_ITEM_TOTALS_SQL}),
item_sold AS (SELECT DISTINCT item_id, date_block_num FROM g WHERE item_cnt_month > 0),
pair_sold AS (SELECT shop_id, item_id, date_block_num FROM g WHERE item_cnt_month > 0)
SELECT g.date_block_num, g.shop_id, g.item_id,
       CAST(coalesce(g.date_block_num - (SELECT max(p.date_block_num) FROM pair_sold p
            WHERE p.shop_id = g.shop_id AND p.item_id = g.item_id AND p.date_block_num < g.date_block_num), -1)
            AS INTEGER) AS pair_months_since_sale,
       CAST(coalesce(g.date_block_num - (SELECT max(i.date_block_num) FROM item_sold i
            WHERE i.item_id = g.item_id AND i.date_block_num < g.date_block_num), -1)
            AS INTEGER) AS item_months_since_sale
FROM g
"""


def _age(grid: DataFrame) -> DataFrame:
    out = P.periods_since_first(grid, PAIR, "date_block_num", "pair_age")
    return P.periods_since_first(out, ["item_id"], "date_block_num", "item_age")


def months_since_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Months since the pair and since the item first appeared on the active grid."""
    return _age(_grid(spark, root)).select(*KEYS, "pair_age", "item_age")


MONTHS_SINCE_FIRST_SEEN_SQL = f"""
WITH g AS ({MONTHLY_SHOP_ITEM_TOTALS_SQL})
SELECT date_block_num, shop_id, item_id,
       CAST(date_block_num - min(date_block_num) OVER (PARTITION BY shop_id, item_id) AS INTEGER) AS pair_age,
       CAST(date_block_num - min(date_block_num) OVER (PARTITION BY item_id) AS INTEGER) AS item_age
FROM g
"""


def sales_category_target_encoding(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Out-of-fold mean clipped units per item category on months 12-33, folds by month.

    Sums and counts per (category, fold) are aggregated once; a row's encoding is the
    category total minus its own fold, so no fold is recomputed.
    """
    from foldwise.operators.encode import oof_mean_encode

    grid = _grid(spark, root).where(F.col("date_block_num").between(12, 33))
    grid = grid.withColumn("fold", F.pmod(F.col("date_block_num"), F.lit(folds)).cast("int"))
    out = oof_mean_encode(grid, "item_category_id", "item_cnt_month", "fold", "enc", fallback="other_folds")
    return out.select(*KEYS, "fold", "enc")


SALES_CATEGORY_TARGET_ENCODING_SQL = f"""
WITH g AS (SELECT *, CAST(date_block_num % 5 AS INTEGER) AS fold
           FROM ({MONTHLY_SHOP_ITEM_TOTALS_SQL}) WHERE date_block_num BETWEEN 12 AND 33),
cf AS (SELECT item_category_id, fold, sum(item_cnt_month) AS s, count(*) AS n FROM g GROUP BY ALL),
c AS (SELECT item_category_id, sum(s) AS s, sum(n) AS n FROM cf GROUP BY ALL),
f AS (SELECT fold, sum(item_cnt_month) AS s, count(*) AS n FROM g GROUP BY fold),
t AS (SELECT sum(item_cnt_month) AS s, count(*) AS n FROM g)
SELECT g.date_block_num, g.shop_id, g.item_id, g.fold,
       CASE WHEN c.n - coalesce(cf.n, 0) > 0 THEN (c.s - coalesce(cf.s, 0)) / (c.n - coalesce(cf.n, 0))
            ELSE (t.s - f.s) / nullif(t.n - f.n, 0) END AS enc
FROM g CROSS JOIN t
JOIN f ON f.fold = g.fold
LEFT JOIN c ON c.item_category_id = g.item_category_id
LEFT JOIN cf ON cf.item_category_id = g.item_category_id AND cf.fold = g.fold
"""


# ---------------------------------------------------------------- reports

def sales_month_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Month of year and days in the month (February always 28) of each month index in
    the sales plus the forecast month."""
    months = read_table(spark, root, "daily_sales").select("date_block_num").distinct()
    months = months.union(spark.range(1).select(F.lit(FORECAST_MONTH).alias("date_block_num"))).distinct()
    return months.select(
        F.col("date_block_num").cast("int"),
        month_of_year("date_block_num").cast("int").alias("month"),
        days_in_month("date_block_num").cast("int").alias("days"),
    )


SALES_MONTH_CALENDAR_SQL = """
WITH m AS (SELECT DISTINCT date_block_num FROM daily_sales UNION SELECT 34)
SELECT date_block_num, CAST(date_block_num % 12 AS INTEGER) AS month,
       CAST([31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][date_block_num % 12 + 1] AS INTEGER) AS days
FROM m
"""


# Public holidays and days off of months 12 to 34, in this order.
HOLIDAYS = [11, 4, 7, 4, 7, 7, 4, 5, 4, 4, 7, 4, 11, 5, 6, 4, 9, 5, 4, 5, 4, 4, 6]


def monthly_sales_with_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue of months 12 to 34 beside their days and holidays; a month without
    sales has neither units nor revenue."""
    months = spark.range(12, FORECAST_MONTH + 1).select(F.col("id").cast("int").alias("date_block_num"))
    totals = clean_daily_sales(spark, root).groupBy("date_block_num").agg(
        F.sum("item_cnt_day").alias("units"), F.sum(F.col("item_price") * F.col("item_cnt_day")).alias("revenue"))
    holidays = F.get(F.array(*map(F.lit, HOLIDAYS)), F.col("date_block_num") - 12)
    out = months.withColumns({"days": days_in_month("date_block_num").cast("int"), "holidays": holidays})
    out = out.withColumn("holiday_share", F.col("holidays") / F.col("days"))
    return out.join(totals, "date_block_num", "left")


MONTHLY_SALES_WITH_HOLIDAYS_SQL = f"""
WITH m AS (SELECT CAST(unnest(range(12, 35)) AS INTEGER) AS date_block_num, unnest({HOLIDAYS}) AS holidays),
d AS (SELECT date_block_num, CAST([31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][date_block_num % 12 + 1] AS INTEGER) AS days,
             holidays FROM m),
t AS (SELECT date_block_num, sum(item_cnt_day) AS units, sum(item_price * item_cnt_day) AS revenue
      FROM ({CLEAN_DAILY_SALES_SQL}) GROUP BY date_block_num)
SELECT date_block_num, days, holidays, holidays / days AS holiday_share, units, revenue FROM d LEFT JOIN t USING (date_block_num)
"""


def sales_revenue_by_shop_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, units and line count per shop from cleaned rows."""
    clean = clean_sales(read_table(spark, root, "daily_sales"))
    return clean.groupBy("date_block_num", "shop_id").agg(
        F.sum(F.col("item_price") * F.col("item_cnt_day")).alias("revenue"),
        F.sum("item_cnt_day").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


SALES_REVENUE_BY_SHOP_MONTH_SQL = f"""
WITH clean AS ({CLEAN_DAILY_SALES_SQL})
SELECT date_block_num, shop_id, sum(item_price * item_cnt_day) AS revenue,
       sum(item_cnt_day) AS units, count(*) AS lines
FROM clean GROUP BY date_block_num, shop_id
"""


def top_items_by_units(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` items with most units over the whole history (ties: smaller id), named."""
    clean = clean_sales(read_table(spark, root, "daily_sales"))
    units = clean.groupBy("item_id").agg(F.sum("item_cnt_day").alias("units"))
    top = units.orderBy(F.col("units").desc(), F.col("item_id").asc()).limit(k)
    names = read_table(spark, root, "item_catalog").select("item_id", "item_name")
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("units").desc(), F.col("item_id").asc())).cast("int"))
    return ranked.join(names, "item_id", "left").select("rank", "item_id", "item_name", "units")


TOP_ITEMS_BY_UNITS_SQL = f"""
WITH clean AS ({CLEAN_DAILY_SALES_SQL}),
u AS (SELECT item_id, sum(item_cnt_day) AS units FROM clean GROUP BY item_id),
r AS (SELECT item_id, units, CAST(row_number() OVER (ORDER BY units DESC, item_id) AS INTEGER) AS rank FROM u)
SELECT r.rank, r.item_id, c.item_name, r.units
FROM r LEFT JOIN item_catalog c ON c.item_id = r.item_id WHERE r.rank <= 10
"""


def role_of_month(m) -> F.Column:
    m = F.col(m) if isinstance(m, str) else m
    return (F.when(m < 12, F.lit("warmup")).when(m <= 32, F.lit("train"))
            .when(m == 33, F.lit("valid")).otherwise(F.lit("test")))


def sales_time_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Role of each month 0-34 (warm-up, train, validation, test) with its row count."""
    grid_rows = _grid(spark, root).groupBy("date_block_num").agg(F.count(F.lit(1)).alias("n"))
    n_req = read_table(spark, root, "forecast_requests").select(F.count(F.lit(1))).scalar()
    months = spark.range(0, FORECAST_MONTH + 1).select(F.col("id").cast("int").alias("date_block_num"))
    out = months.join(grid_rows, "date_block_num", "left")
    rows = F.when(F.col("date_block_num") == FORECAST_MONTH, n_req).otherwise(F.coalesce("n", F.lit(0)))
    return out.select("date_block_num", role_of_month("date_block_num").alias("role"),
                      rows.cast("long").alias("rows"))


SALES_TIME_HOLDOUT_SQL = f"""
WITH g AS ({MONTHLY_SHOP_ITEM_TOTALS_SQL}),
n AS (SELECT date_block_num, count(*) AS n FROM g GROUP BY date_block_num),
m AS (SELECT CAST(range AS INTEGER) AS date_block_num FROM range(0, 35))
SELECT m.date_block_num,
       CASE WHEN m.date_block_num < 12 THEN 'warmup' WHEN m.date_block_num <= 32 THEN 'train'
            WHEN m.date_block_num = 33 THEN 'valid' ELSE 'test' END AS role,
       CASE WHEN m.date_block_num = 34 THEN (SELECT count(*) FROM forecast_requests)
            ELSE coalesce(n.n, 0) END AS rows
FROM m LEFT JOIN n ON n.date_block_num = m.date_block_num
"""


def naive_sales_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Month-33 units of each requested pair, clipped to [0, 20] and 0 when absent; the
    submission table is written sorted by ID and returned."""
    out_dir = out_dir or run_dir(spark, "naive_sales_forecast")
    clean = clean_sales(read_table(spark, root, "daily_sales"))
    req = read_table(spark, root, "forecast_requests")
    fc = P.naive_forecast(clean.withColumnRenamed("item_cnt_day", "units"), req, PAIR,
                          "date_block_num", "units", 33, "item_cnt_month")
    sub = fc.select("ID", "item_cnt_month").orderBy("ID")
    path = join_path(out_dir, "submission")
    save_stage(sub, path)
    return spark.read.parquet(path).orderBy("ID")


NAIVE_SALES_FORECAST_SQL = f"""
WITH clean AS ({CLEAN_DAILY_SALES_SQL}),
u AS (SELECT shop_id, item_id, sum(item_cnt_day) AS units FROM clean
      WHERE date_block_num = 33 GROUP BY shop_id, item_id)
SELECT r.ID, least(greatest(coalesce(u.units, 0), 0), 20) AS item_cnt_month
FROM forecast_requests r LEFT JOIN u ON u.shop_id = r.shop_id AND u.item_id = r.item_id
ORDER BY r.ID
"""


# ---------------------------------------------------------------- incremental totals

TOTALS_SCHEMA = ("date_block_num int, shop_id int, item_id int, units double, lines bigint, "
                 "open_units double, open_lines bigint, priced_lines bigint")
TOTALS = ["units", "lines", "open_units", "open_lines", "priced_lines"]


def batch_totals(rows: DataFrame) -> DataFrame:
    """Sums of daily rows per month, shop and item that any later batch can be added to.

    A row with a negative price counts only if its group has a positive price to repair it
    with, which may arrive in another batch.  Such rows are summed apart as open.
    """
    trimmed = C.trim_outliers(rows, {"item_cnt_day": MAX_ITEM_COUNT, "item_price": MAX_ITEM_PRICE})
    is_open, units = F.col("item_price") < 0, F.col("item_cnt_day")
    return trimmed.groupBy(*KEYS).agg(
        F.sum(F.when(is_open, 0.0).otherwise(units)).alias("units"), F.count_if(~is_open).alias("lines"),
        F.sum(F.when(is_open, units).otherwise(0.0)).alias("open_units"), F.count_if(is_open).alias("open_lines"),
        F.count_if(F.col("item_price") > 0).alias("priced_lines"))


def settled_totals(stored: DataFrame) -> DataFrame:
    """Monthly units and lines from stored sums: open rows count where a price was found."""
    priced = F.col("priced_lines") > 0
    settled = stored.select(*KEYS, (F.col("units") + F.when(priced, F.col("open_units")).otherwise(0.0)).alias("units"),
                            (F.col("lines") + F.when(priced, F.col("open_lines")).otherwise(0)).alias("lines"))
    return (C.remap_ids(settled.where("lines > 0"), "shop_id", DUPLICATE_SHOPS)
            .groupBy(*KEYS).agg(F.sum("units").alias("units"), F.sum("lines").alias("lines")))


def upsert_monthly_totals(spark: SparkSession, root: str, out_dir: str | None = None, batches: int = 4,
                          order: tuple[int, ...] | None = None, replay: int = 0) -> DataFrame:
    """Merge daily rows into a stored monthly totals table batch by batch.

    The input is cut into ``batches`` arrival batches by a hash of the row, so batches share
    months.  They are applied in ``order`` (default: the last first), and one is then replayed
    as after a restart; the batch log makes it a no-op.  Returns the totals of the stored
    table, which equal those of the whole input.
    """
    from foldwise.streaming.incremental import TotalsStore

    order = tuple(reversed(range(batches))) if order is None else order
    if sorted(order) != list(range(batches)):
        raise ValueError(f"order must name each of the {batches} batches once")
    out_dir = out_dir or run_dir(spark, "upsert_monthly_totals")
    store = TotalsStore(spark, join_path(out_dir, "monthly_totals"), KEYS, TOTALS, TOTALS_SCHEMA)
    sales = read_table(spark, root, "daily_sales")
    part = F.pmod(F.xxhash64(*sales.columns), F.lit(batches))
    for b in [*order, replay]:
        store.apply(f"batch-{b}", batch_totals(sales.where(part == b)))
    return settled_totals(store.current())


UPSERT_MONTHLY_TOTALS_SQL = f"""
WITH clean AS ({CLEAN_DAILY_SALES_SQL})
SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS units, count(*) AS lines
FROM clean GROUP BY date_block_num, shop_id, item_id
"""


# ---------------------------------------------------------------- feature panel and forecast

FEATURE_COLUMNS = [
    *[f"lag_{k}" for k in LAGS],
    *[f"{g}_mean_lag_1" for g in GROUP_MEANS],
    "pair_months_since_sale", "item_months_since_sale", "pair_age", "item_age",
    "month", "days", "item_category_id", "shop_id",
]
#: What the catalogues' names tell about shops and categories.
CATALOGUE_COLUMNS = ["shop_town", "shop_kind", "category_group"]


def feature_panel(spark: SparkSession, root: str) -> DataFrame:
    """The active grid of months 0-33 plus the requested pairs as month 34, with lag,
    lagged group-mean, recency, age and calendar features; months 0-11 are dropped."""
    clean = clean_sales(read_table(spark, root, "daily_sales"))
    items = read_table(spark, root, "item_catalog")
    grid = active_monthly_grid(clean, items).drop("revenue")
    req = (read_table(spark, root, "forecast_requests")
           .select(F.lit(FORECAST_MONTH).alias("date_block_num"), "shop_id", "item_id")
           .join(items.select("item_id", "item_category_id"), "item_id", "left")
           .select(*KEYS, "item_category_id", F.lit(None).cast("double").alias("item_cnt_month")))
    panel = panel_features(grid.unionByName(req))
    return with_catalogues(panel, read_table(spark, root, "shop_catalog"), read_table(spark, root, "item_categories"))


def with_catalogues(panel: DataFrame, shops: DataFrame, categories: DataFrame) -> DataFrame:
    """Add numbered towns and kinds of shops (the first two words of their names) and groups of categories."""
    words = F.split(F.trim(F.translate("shop_name", "!", "")), r"\s+")
    shops = shops.select("shop_id", words[0].alias("shop_town"), F.get(words, F.lit(1)).alias("shop_kind"))
    group = F.trim(F.split("item_category_name", r" - | \(")[0])
    categories = categories.select("item_category_id", group.alias("category_group"))
    for names, key in ((shops, "shop_id"), (categories, "item_category_id")):
        cols = [c for c in names.columns if c != key]
        panel = panel.join(stored(label_encode(names, cols, label_vocabulary(names, cols)), "catalogue"), key, "left")
    return panel


def panel_features(panel: DataFrame) -> DataFrame:
    """Lag, lagged group-mean, recency, age and calendar features of a monthly panel, from month 12 on.

    All features of a pair come from windows over its own months, which share one shuffle and sort.
    Those of an item are found on its months, whatever the number of shops, and joined once.
    """
    panel = stored(panel, "monthly_panel")
    items = panel.groupBy("item_id", "date_block_num").agg(F.max("item_cnt_month").alias("most"))
    items = P.periods_since_last(items, ["item_id"], "date_block_num", F.col("most") > 0, "item_months_since_sale")
    items = P.periods_since_first(items, ["item_id"], "date_block_num", "item_age").drop("most")
    panel = P.lagged_group_means(panel, PAIR, "date_block_num", "item_cnt_month", GROUP_MEANS)
    panel = P.period_lags(panel, PAIR, "date_block_num", "item_cnt_month", LAGS, prefix="lag_")
    panel = P.periods_since_last(panel, PAIR, "date_block_num", F.col("item_cnt_month") > 0, "pair_months_since_sale")
    first = F.min("date_block_num").over(Window.partitionBy(*PAIR).orderBy("date_block_num"))
    panel = panel.withColumn("pair_age", (F.col("date_block_num") - first).cast("int"))
    panel = panel.join(stored(items, "item_months"), ["item_id", "date_block_num"], "left")
    panel = panel.withColumns({"month": month_of_year("date_block_num").cast("int"),
                               "days": days_in_month("date_block_num").cast("int")})
    # Only unit lags are zero-filled; lagged means stay missing until the model input.
    panel = panel.fillna(0.0, [f"lag_{k}" for k in LAGS])
    return panel.where(F.col("date_block_num") >= 12)


def sales_feature_panel(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stage job: write the monthly training panel (months 12-34, all features),
    partitioned by month, and return it."""
    out_dir = out_dir or run_dir(spark, "sales_feature_panel")
    path = join_path(out_dir, "panel")
    save_stage(feature_panel(spark, root), path, partition_by=["date_block_num"])
    return spark.read.parquet(path)


def merge_alike(rows: DataFrame, cols: list[str], value: str) -> DataFrame:
    """One row for all ``rows`` that are equal in ``cols``, with their mean ``value`` and their number as ``weight``."""
    return rows.groupBy(*cols).agg(F.avg(value).alias(value), F.count(F.lit(1)).cast("double").alias("weight"))


def fit_forecasters(rows: DataFrame, cols: list[str], trees: int | None = None) -> tuple[PipelineModel, int]:
    """Boosted trees and a random forest on ``rows``, which predict columns ``boosted`` and ``forest``.

    Rows marked ``held`` are fitted by neither.  Boosting stops once they are predicted no better, or
    after ``trees`` trees; the number of its trees is returned too.

    Most pairs sell nothing in most months, so many rows have the same features.  Such rows are fitted as
    one, of their mean units and their total weight: for squared errors that leaves splits and leaves as they are.
    """
    boosting = GBTRegressor(featuresCol="features", labelCol="item_cnt_month", predictionCol="boosted", maxIter=trees or 40,
                            maxDepth=6, stepSize=0.2, subsamplingRate=0.8, featureSubsetStrategy="0.7", seed=11, maxBins=64, weightCol="weight")
    if trees is None:
        boosting = boosting.setParams(validationIndicatorCol="held", validationTol=0.0)
    forest = RandomForestRegressor(featuresCol="features", labelCol="item_cnt_month", predictionCol="forest", numTrees=40,
                                   maxDepth=8, seed=11, maxBins=64, weightCol="weight")
    inputs = assemble(cols)
    merged = merge_alike(rows, [*cols, "held"], "item_cnt_month").persist()
    try:
        data = inputs.transform(merged)
        boosted = boosting.fit(data)
        return PipelineModel([inputs, boosted, forest.fit(data.where(~F.col("held")))]), boosted.getNumTrees
    finally:
        merged.unpersist()


def forecasts(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with both forecasts, their mean ``blend`` and ``naive``, last month's units, all within [0, 20]."""
    out = model.transform(rows).withColumns({"boosted": clip("boosted", 0.0, 20.0), "forest": clip("forest", 0.0, 20.0), "naive": clip("lag_1", 0.0, 20.0)})
    return out.withColumn("blend", (F.col("boosted") + F.col("forest")) / 2)


def forecast_errors(scored: DataFrame, actual: str) -> DataFrame:
    """RMSE of each forecast against ``actual``."""
    errors = [regression_metrics(scored, actual, c).select(F.lit(c).alias("forecast"), "rmse") for c in ("naive", "boosted", "forest", "blend")]
    return reduce(DataFrame.unionByName, errors)


def backtest_sales_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The last known month forecast by boosted trees, a forest and their mean, beside the naive forecast
    and the actual units.  That month's units only decide when boosting stops; the RMSE of each is stored."""
    out_dir = out_dir or run_dir(spark, "backtest_sales_forecast")
    last = FORECAST_MONTH - 1
    panel = panel_features(_grid(spark, root).drop("revenue")).fillna(-1.0, FEATURE_COLUMNS)
    save_stage(panel.withColumn("held", F.col("date_block_num") == last), join_path(out_dir, "panel"))
    panel = spark.read.parquet(join_path(out_dir, "panel"))
    model, _ = fit_forecasters(panel, FEATURE_COLUMNS)
    scored = forecasts(model, panel.where("held")).select(*PAIR, F.col("item_cnt_month").alias("actual"), "naive", "boosted", "forest", "blend")
    save_stage(scored, join_path(out_dir, "forecasts"))
    scored = spark.read.parquet(join_path(out_dir, "forecasts"))
    save_stage(forecast_errors(scored, "actual"), join_path(out_dir, "rmse"))
    return scored


def forecast_monthly_sales(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: clean daily rows, build and write the feature panel, hold out month 33 (the RMSE of
    each forecast is written), refit on months 12-33 with as many trees as served best, and
    write one forecast per request id, the mean of boosted trees and a forest."""
    out_dir = out_dir or run_dir(spark, "forecast_monthly_sales")
    cols = [*FEATURE_COLUMNS, *CATALOGUE_COLUMNS]
    panel = sales_feature_panel(spark, root, out_dir).fillna(-1.0, cols).withColumn("held", F.col("date_block_num") == FORECAST_MONTH - 1)
    known = panel.where(F.col("date_block_num") < FORECAST_MONTH)
    model, trees = fit_forecasters(known, cols)
    save_stage(forecast_errors(forecasts(model, known.where("held")), "item_cnt_month"), join_path(out_dir, "validation_rmse"))
    full, _ = fit_forecasters(known.withColumn("held", F.lit(False)), cols, trees)
    pred = forecasts(full, panel.where(F.col("date_block_num") == FORECAST_MONTH)).select(*PAIR, F.col("blend").alias("item_cnt_month"))
    req = read_table(spark, root, "forecast_requests").select("ID", "shop_id", "item_id")
    sub = req.join(pred.dropDuplicates(PAIR), PAIR, "left").select("ID", F.coalesce("item_cnt_month", F.lit(0.0)).alias("item_cnt_month"))
    path = join_path(out_dir, "submission")
    save_stage(sub.orderBy("ID"), path)
    return spark.read.parquet(path).orderBy("ID")
