"""Sales panel jobs against their SQL statements, on the regular and the odd tables."""

import pytest
from pyspark.sql import functions as F

from foldwise.plans import sales
from tests.conftest import assert_same, duck

CASES = {
    "clean_daily_sales": (sales.clean_daily_sales, sales.CLEAN_DAILY_SALES_SQL),
    "dedupe_daily_sales": (sales.dedupe_daily_sales, sales.DEDUPE_DAILY_SALES_SQL),
    "validate_daily_sales": (sales.validate_daily_sales, sales.VALIDATE_DAILY_SALES_SQL),
    "monthly_shop_item_totals": (sales.monthly_shop_item_totals, sales.MONTHLY_SHOP_ITEM_TOTALS_SQL),
    "full_monthly_grid": (sales.full_monthly_grid, sales.FULL_MONTHLY_GRID_SQL),
    "monthly_unit_change": (sales.monthly_unit_change, sales.MONTHLY_UNIT_CHANGE_SQL),
    "sales_period_lags": (sales.sales_period_lags, sales.SALES_PERIOD_LAGS_SQL),
    "lagged_group_mean_units": (sales.lagged_group_mean_units, sales.LAGGED_GROUP_MEAN_UNITS_SQL),
    "months_since_last_sale": (sales.months_since_last_sale, sales.MONTHS_SINCE_LAST_SALE_SQL),
    "months_since_first_seen": (sales.months_since_first_seen, sales.MONTHS_SINCE_FIRST_SEEN_SQL),
    "sales_category_target_encoding": (sales.sales_category_target_encoding,
                                       sales.SALES_CATEGORY_TARGET_ENCODING_SQL),
    "sales_month_calendar": (sales.sales_month_calendar, sales.SALES_MONTH_CALENDAR_SQL),
    "sales_revenue_by_shop_month": (sales.sales_revenue_by_shop_month, sales.SALES_REVENUE_BY_SHOP_MONTH_SQL),
    "top_items_by_units": (sales.top_items_by_units, sales.TOP_ITEMS_BY_UNITS_SQL),
    "sales_time_holdout": (sales.sales_time_holdout, sales.SALES_TIME_HOLDOUT_SQL),
    "monthly_sales_with_holidays": (sales.monthly_sales_with_holidays, sales.MONTHLY_SALES_WITH_HOLIDAYS_SQL),
    "naive_sales_forecast": (sales.naive_sales_forecast, sales.NAIVE_SALES_FORECAST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.parametrize("name", ["monthly_shop_item_totals", "sales_period_lags", "months_since_last_sale"])
def test_matches_sql_on_regular_rows(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, small_dir), duck(small_dir), sql)


def test_clean_laws(spark, odd_dir):
    from pyspark.sql import functions as F
    out = sales.clean_daily_sales(spark, odd_dir)
    assert out.where(F.col("item_price") < 0).count() == 0
    assert out.where(F.col("shop_id").isin(0, 1, 10)).count() == 0


def test_full_grid_size(spark, small_dir):
    grid = sales.full_monthly_grid(spark, small_dir)
    clean = sales.clean_daily_sales(spark, small_dir)
    from foldwise.sources.tables import read_table
    items = read_table(spark, small_dir, "item_catalog").select("item_id").distinct().count()
    assert grid.count() == 34 * clean.select("shop_id").distinct().count() * items


def test_backtest_beats_the_naive_forecast(spark, small_dir):
    grid = {(r["shop_id"], r["item_id"], r["date_block_num"]): r["item_cnt_month"]
            for r in sales.monthly_shop_item_totals(spark, small_dir).where("date_block_num >= 32").collect()}
    found = sales.backtest_sales_forecast(spark, small_dir).collect()
    assert {(r["shop_id"], r["item_id"], 33): r["actual"] for r in found} == {k: v for k, v in grid.items() if k[2] == 33}
    assert all(r["naive"] == grid.get((r["shop_id"], r["item_id"], 32), 0) for r in found)
    assert all(0 <= r[c] <= 20 for r in found for c in ("boosted", "forest")) and all(r["blend"] == (r["boosted"] + r["forest"]) / 2 for r in found)
    naive, blend = (sum((r[c] - r["actual"]) ** 2 for r in found) for c in ("naive", "blend"))
    assert blend < naive


def test_every_request_gets_a_forecast(spark, small_dir, tmp_path):
    found = sales.forecast_monthly_sales(spark, small_dir, str(tmp_path)).collect()
    requests = duck(small_dir).execute("SELECT ID FROM forecast_requests ORDER BY ID").fetchall()
    assert [(r["ID"],) for r in found] == requests
    assert all(0 <= r["item_cnt_month"] <= 20 for r in found)
    rmse = {r["forecast"]: r["rmse"] for r in spark.read.parquet(f"{tmp_path}/validation_rmse").collect()}
    assert rmse["blend"] < rmse["naive"]
    panel = spark.read.parquet(f"{tmp_path}/panel")
    assert panel.where("shop_town IS NULL OR category_group IS NULL").count() == 0


def test_panel_features_share_one_shuffle_of_the_panel(spark):
    # Units of two shops and two items, made up for the test.
    rows = [(m, shop, item, item % 2, float(m % 3 * shop)) for m in range(14) for shop in (1, 2) for item in (5, 6) if m != 11 or shop == 1]
    grid = spark.createDataFrame(rows, "date_block_num int, shop_id int, item_id int, item_category_id int, item_cnt_month double")
    panel = sales.panel_features(grid)
    assert panel._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = {(r["date_block_num"], r["shop_id"], r["item_id"]): r for r in panel.collect()}
    assert len(found) == 8
    row = found[12, 2, 5]  # shop 2 has no month 11
    assert (row["lag_1"], row["lag_2"], row["shop_mean_lag_1"], row["pair_months_since_sale"], row["item_months_since_sale"]) == (0.0, 2.0, None, 2, 1)
    assert (found[13, 2, 5]["pair_age"], found[13, 1, 6]["item_age"], found[12, 1, 5]["item_mean_lag_1"]) == (13, 13, 2.0)


def test_rows_alike_are_fitted_as_one(spark):
    units = [0.0] * 10 + [3.0] * 5
    rows = spark.createDataFrame([(float(x), u) for x in range(20) for u in units], "x double, item_cnt_month double").withColumn("held", F.lit(False))
    merged = sales.merge_alike(rows, ["x", "held"], "item_cnt_month").collect()
    assert sorted((r["x"], r["item_cnt_month"], r["weight"]) for r in merged) == [(float(x), 1.0, 15.0) for x in range(20)]
    model, _ = sales.fit_forecasters(rows, ["x"], trees=1)
    # Whichever rows a tree samples, those with equal features come together and keep their mean.
    assert all(abs(r[c] - 1.0) < 1e-9 for r in model.transform(rows).collect() for c in ("boosted", "forest"))
