"""Small made-up inputs whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillstar.functions.calendar import calendar_columns
from tillstar.operators import baskets, cleanse, profiles, versions
from tillstar.operators.segments import customer_cohort_retention
from tillstar.operators.star import Star
from tillstar.plans import reports
from tillstar.plans.warehouse import read_master
from tillstar.schemas import (CUSTOMERS, FACT_SALES, FEED_FILES, FEED_LINES, PRODUCT_CHANGES,
                              RAW_PRODUCTS, TXN_FEED)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def same(df, expected: list[tuple], *columns: str) -> None:
    assert Counter(map(tuple, df.select(*columns or df.columns).collect())) == Counter(expected)


@pytest.fixture(scope="module")
def star(spark):
    fact = spark.createDataFrame([
        # order, day, product, customer, store, supplier, quantity, sale
        (1, 20190105, 1, 1, 1, 1, 1, D(10)),   # Saturday
        (1, 20190105, 1, 1, 1, 1, 1, D(10)),   # the same line again
        (1, 20190105, 2, 1, 1, 2, 2, D(6)),
        (2, 20190107, 1, 2, 1, 1, 1, D(10)),   # Monday
        (2, 20190107, 2, 2, 1, 2, 1, D(3)),
        (2, 20190107, 3, 2, 2, 1, 1, None),    # product without a price
        (3, 20190702, 1, 1, 1, 1, 4, D(40)),
        (4, 20200301, 2, 3, 2, 2, -1, D(-3)),  # returned
    ], FACT_SALES)
    days = spark.createDataFrame([(dt.date(2019, 1, 5),), (dt.date(2019, 1, 7),),
                                  (dt.date(2019, 7, 2),), (dt.date(2020, 3, 1),)], "d date")
    dim_date = days.select(*(c.alias(n) for n, c in calendar_columns(F.col("d")).items()))
    names = lambda rows, kind: spark.createDataFrame(
        rows, f"{kind}_id long, {kind}_name string")
    return Star(names([(1, "Kettle"), (2, "Lamp"), (3, "Mug")], "product"), None,
                names([(1, "North"), (2, "South")], "store"),
                names([(1, "Acme"), (2, "Brill")], "supplier"), dim_date, None, fact)


def test_pairs_and_rules_of_baskets(star):
    same(baskets.product_pair_counts(star.fact), [(1, 2, 3, 2), (1, 3, 1, 1), (2, 3, 1, 1)],
         "product_id1", "product_id2", "line_pairs", "orders")
    same(reports.product_affinity(star),
         [("Kettle", "Lamp", 3), ("Kettle", "Mug", 1), ("Lamp", "Mug", 1)])
    rules = {(r.antecedent, r.consequent): r
             for r in baskets.basket_association_rules(star.fact, min_support=2).collect()}
    assert rules.keys() == {(1, 2), (2, 1)}
    for rule in rules.values():  # 2 of 4 baskets hold both, 3 of 4 each
        assert rule.support_count == 2
        assert rule.confidence == pytest.approx(2 / 3) and rule.lift == pytest.approx(8 / 9)
    sets = baskets.frequent_basket_itemsets(star.fact, min_support=2).collect()
    assert {(tuple(r["items"]), r.size, r.support_count) for r in sets} == {
        ((1,), 1, 3), ((2,), 1, 3), ((1, 2), 2, 2)}


def test_reports_by_month_and_half_year(star):
    same(reports.top_products_per_month_day_type(star, k=2), [
        (1, "Weekday", 1, "Kettle", 10), (1, "Weekday", 2, "Lamp", 3),
        (1, "Weekend", 1, "Kettle", 20), (1, "Weekend", 2, "Lamp", 6),
        (7, "Weekday", 1, "Kettle", 40)])
    monthly = reports.supplier_monthly_volatility(star)
    same(monthly, [(1, 1, 1, 30, None), (1, 1, 7, 40, 30), (1, 2, 1, 9, None),
                   (2, 1, 1, None, None), (2, 2, 3, -3, None)],
         "store_id", "supplier_id", "month", "total_sales", "previous_sales")
    assert monthly.where("month = 7").first().change_pct == pytest.approx(100 / 3)
    same(reports.product_half_year_comparison(star), [
        ("Kettle", 30, 3, 40, 4, 70, 7), ("Lamp", 9, 3, 0, 0, 9, 3), ("Mug", None, 1, 0, 0, None, 1)])


def test_yearly_rollup_has_every_subtotal(star):
    same(reports.yearly_revenue_rollup(star).where("grouping_level > 1"), [
        (None, None, 4, 76), (2019, None, 3, 79), (2020, None, 3, -3),
        (2019, "North", 2, 79), (2019, "South", 2, None), (2020, "South", 2, -3)],
        "year", "store_name", "grouping_level", "total_sales")


def test_daily_spikes_are_strictly_above_the_mean(star):
    days = reports.product_daily_spikes(star, factor=D("1.5"))
    same(days.where("day_status = 'Spike'"), [(1, 20190702), (2, 20190105)], "product_id", "date_id")
    assert days.count() == 7


def test_cohorts(star):
    same(customer_cohort_retention(star.fact, star.dim_date), [
        (dt.date(2019, 1, 1), 0, 2, 2, 100, 39), (dt.date(2019, 1, 1), 6, 2, 1, 50, 40),
        (dt.date(2020, 3, 1), 0, 1, 1, 100, -3)])


@pytest.fixture(scope="module")
def master(spark):
    return spark.createDataFrame([(1, "Kettle", "$10", 5, "Acme", 1, "North", 1)], RAW_PRODUCTS)


@pytest.fixture(scope="module")
def changes(spark):
    rows = [(7, 1, "Kettle", "12", at("2019-02-01")), (7, 1, "Kettle", "12", at("2019-02-01")),
            (9, 1, "Kettle 2", "12", at("2019-03-01")), (10, 1, "Kettle 2", "15", at("2019-04-01")),
            (11, 1, "Kettle 2", "14", at("2019-04-01")), (12, 2, "Lamp", "3", at("2019-05-01"))]
    return spark.createDataFrame([(*row[:4], 5, "Acme", 1, "North", row[4]) for row in rows],
                                 PRODUCT_CHANGES)


@pytest.fixture(scope="module")
def sales(spark):
    rows = [(1, 1, "2019-01-10"), (1, 2, "2019-02-01"), (1, 1, "2019-03-10"), (1, 3, "2019-04-01"),
            (2, 1, "2019-04-30"), (2, 1, "2019-05-02")]
    return spark.createDataFrame(
        [(i, at("2019-01-01"), product, quantity, 1, i, at(received))
         for i, (product, quantity, received) in enumerate(rows)], TXN_FEED)


def test_product_versions(master, changes):
    march, april = at("2019-03-01"), at("2019-04-01")
    same(versions.product_price_history(master, changes), [
        (1, None, None, at("2019-02-01"), 10), (1, 7, at("2019-02-01"), march, 12),
        (1, 9, march, april, 12), (1, 10, april, april, 15), (1, 11, april, None, 14),
        (2, 12, at("2019-05-01"), None, 3)],
        "product_id", "change_id", "valid_from", "valid_to", "product_price")
    same(versions.product_master_as_of(master, changes, at("2019-03-15")), [(1, "Kettle 2", 9)],
         "product_id", "product_name", "version_change_id")


def test_sales_take_the_price_of_their_arrival(spark, master, changes, sales):
    customers = spark.createDataFrame([(1, "Ada", "F")], CUSTOMERS)
    history = versions.product_versions(master, changes)
    same(versions.asof_enrich_transactions(sales, customers, history),
         [(0, 10), (1, 24), (2, 12), (3, 42), (5, 3)], "order_id", "total_sale")
    same(versions.product_price_change_impact(sales, customers, master, changes), [
        (1, 7, at("2019-02-01"), 10, 12, None, at("2019-04-01"), 1, 10, 3, 36),
        (1, 11, at("2019-04-01"), 12, 14, at("2019-02-01"), None, 3, 36, 3, 42)])


def test_profiles(spark, sales):
    same(profiles.late_arrival_profile(sales.where("order_id < 2"), 10 * 86400), [
        (dt.date(2019, 1, 10), 1, 0, 9 * 86400), (dt.date(2019, 2, 1), 1, 1, 31 * 86400)])
    orders = spark.createDataFrame(
        [(1, 1, "a"), (1, 1, "a"), (1, 2, "a"), (2, 1, "a"), (2, 1, "b"), (3, 1, "a")],
        "order_id long, product_id long, order_ts string")
    same(profiles.duplicate_orders(orders), [(1, 3, 2, 1, 1), (2, 2, 1, 2, 0)])
    customers = spark.createDataFrame(
        [(1, "", " Male "), (2, "", "F"), (3, "", "F"), (4, "", "x"), (5, "", None)], CUSTOMERS)
    same(profiles.customer_gender_codes(customers),
         [(" Male ", "M", 1), ("F", "F", 2), ("x", "U", 1), (None, None, 1)])


def test_supplier_numbers_and_shared_names(spark):
    raw = spark.createDataFrame([
        (1, "Cup", "1", 9, "Zeta", 1, "N", 1), (2, "Cup", "1", 9, "Yps", 1, "N", 2),
        (3, "cup", "1", 8, "Zeta", 1, "N", 3), (4, None, "1", 7, None, 1, "N", 4)], RAW_PRODUCTS)
    same(cleanse.supplier_id_crosswalk(raw),
         [(9, "Zeta", 1, 1), (9, "Yps", 2, 1), (8, "Zeta", 1, 1), (7, None, None, 1)])
    same(cleanse.product_name_collisions(raw), [("Cup", 2, 1, 2)])


def test_delay_of_feed_files(spark):
    lines = spark.createDataFrame([
        ("a", 1, "header"), ("a", 2, "1,2019-01-01 10:00:00,5,1,7,1"),
        ("a", 3, "2,2019-01-01 11:00:00,5,1,7,2"), ("a", 4, "broken"), ("b", 1, "header")], FEED_LINES)
    files = spark.createDataFrame([("a", at("2019-01-01 12:00:00")), ("c", at("2019-01-02"))],
                                  FEED_FILES)
    same(profiles.feed_file_latency(files, lines), [
        ("a", at("2019-01-01 12:00:00"), 2, 3600, 5400, 7200), ("b", None, 0, None, None, None),
        ("c", at("2019-01-02"), 0, None, None, None)])


def test_master_in_several_files_is_numbered_in_file_order(spark, tmp_path):
    folder = tmp_path / "products.csv"
    folder.mkdir()
    line = "{0},Item,1,1,Supplier {0},1,North\r\n"
    # The second file is the larger one, which Spark reads first.
    for name, ids in (("part-1.csv", range(1, 3)), ("part-2.csv", range(3, 40))):
        (folder / name).write_text("header\r\n" + "".join(map(line.format, ids)), newline="")
    got = read_master(spark, str(folder), RAW_PRODUCTS)
    assert got.columns == RAW_PRODUCTS.fieldNames()
    same(got, [(i, i) for i in range(1, 40)], "product_id", "line_no")
