"""Feed line rules, feed files, master cleaning and the delimited round trip."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillstar.operators.cleanse import clean_product_master, supplier_numbers
from tillstar.operators.components import supplier_entity_components
from tillstar.operators.numbering import number_in_order
from tillstar.schemas import FEED_LINES, PRODUCTS, RAW_PRODUCTS
from tillstar.sources.delimited import read_master_csv, write_master_csv

TS = "2019-03-04 05:06:07"

# (line, expected outcome, expected product id when accepted)
LINES = [
    (f"1,{TS},10,2,1,5", "accepted", 10),
    (f"1\t{TS}\t10\t2\t1\t5", "accepted", 10),
    (f"1, {TS} ,10,\t2,1,5,extra", "accepted", 10),
    (f"1,{TS},10,-2,1,5", "accepted", 10),
    (f"1,{TS},010,2,1,5", "accepted", 10),
    (f"+1,{TS},10,2,1,5\r", "accepted", 10),
    ("", "blank", None),
    (" \t \r", "blank", None),
    (f"1,{TS},10", "too_few_fields", None),
    (f"1,{TS},10,2,1,", "too_few_fields", None),
    (f"1\t{TS}\t10\t2\t1\t\r", "bad_key", None),
    (f'1,{TS},"10",2,1,5', "bad_key", None),
    (f"x1,{TS},10,2,1,5", "bad_key", None),
    (f"1,{TS},10,2,99999999999999999999,5", "bad_key", None),
    (f"1,{TS},10,2.0,1,5", "bad_quantity", None),
    (f"1,{TS},10,3000000000,1,5", "bad_quantity", None),
    ("1,soon,10,2,1,5", "bad_timestamp", None),
    ("1,2019-02-30 10:00:00,10,2,1,5", "bad_timestamp", None),
    ("1,2019-02-28 24:00:00,10,2,1,5", "bad_timestamp", None),
    ("1,2019/02/28 10:00:00,10,2,1,5", "bad_timestamp", None),
    ("1,,10,2,1,5", "bad_timestamp", None),
]


def test_suppliers_numbered_by_first_appearance(spark):
    raw = spark.createDataFrame([
        (1, "a", "1$", 9, "Zed", 1, "S"), (2, "b", "1$", 9, "Acme", 1, "S"),
        (3, "c", "1$", 4, "Zed", 1, "S"), (4, "d", "1$", 2, "acme", 1, "S"),
        (5, "e", "1$", 2, None, 1, "S"),
    ], "product_id long, product_name string, product_price string, supplier_id long, "
       "supplier_name string, store_id long, store_name string")
    raw = raw.withColumn("line_no", F.col("product_id"))
    got = {r.product_id: r.supplier_id for r in clean_product_master(raw).collect()}
    assert got == {1: 1, 2: 2, 3: 1, 4: 3, 5: None}


def test_numbering_is_dense_and_ordered_across_ranges(spark):
    values = random.Random(7).sample(range(10_000), 500)
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    got = sorted((r.v, r.n) for r in number_in_order(df, "v", "n", range_width=64).collect())
    assert [n for _, n in got] == list(range(1, 501))


def test_supplier_numbers_ignore_row_order(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/product_master.parquet")
    a = sorted(tuple(r) for r in supplier_numbers(raw).collect())
    b = sorted(tuple(r) for r in supplier_numbers(raw.repartition(5).orderBy(F.rand(3))).collect())
    assert a == b


def test_price_clean_up(spark):
    raw = spark.createDataFrame(
        [(1, "129.99$"), (2, "$129.99"), (3, " 129.99$ "), (4, "129.9$"), (5, None)],
        "product_id long, product_price string")
    full = raw.select("product_id", F.lit("n").alias("product_name"), "product_price",
                      F.lit(1).cast("long").alias("supplier_id"),
                      F.lit("s").alias("supplier_name"), F.lit(1).cast("long").alias("store_id"),
                      F.lit("t").alias("store_name"), F.col("product_id").alias("line_no"))
    got = {r.product_id: r.product_price for r in clean_product_master(full).collect()}
    assert got == {1: D("129.99"), 2: D("129.99"), 3: D("129.99"), 4: D("129.90"), 5: None}


def test_bad_price_fails_the_job(spark):
    raw = spark.createDataFrame(
        [(1, "n", "12x$", 1, "s", 1, "t", 1)],
        "product_id long, product_name string, product_price string, supplier_id long, "
        "supplier_name string, store_id long, store_name string, line_no long")
    with pytest.raises(Exception, match="price is not a number"):
        clean_product_master(raw).collect()


def test_master_csv_round_trip_keeps_every_value(spark, tmp_dir):
    rows = [
        (1, 'Kettle, "Pro"', D("10.00"), 1, "Acme, Inc.", 1, "North"),
        (2, "  padded\t", D("2.50"), 2, "", 2, "South"),
        (3, None, None, None, None, None, None),
        (4, "Ünïcødé ☕", D("0.01"), 4, "line\nbreak", 4, "quote\"inside"),
    ]
    df = spark.createDataFrame(rows, PRODUCTS)
    path = os.path.join(tmp_dir, "csv")
    write_master_csv(df, path, files=3)
    names = [n for n in os.listdir(path) if n.endswith(".csv")]
    assert len(names) >= 2
    for name in names:
        with open(os.path.join(path, name), newline="") as f:
            text = f.read()
        if text:
            assert text.startswith("product_id,") and "\r\n" in text
    back = sorted(tuple(r) for r in read_master_csv(spark, path, PRODUCTS).collect())
    assert back == sorted(rows, key=lambda r: r[0])


def _components_by_union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for raw_id, name in pairs:
        a, b = find(("i", raw_id)), find(("n", name))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        ids = [m[1] for m in members if m[0] == "i"]
        names = [m[1] for m in members if m[0] == "n"]
        for name in names:
            out[name] = (min(ids), len(names), len(ids))
    return out


def test_supplier_components_match_union_find(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/product_master.parquet")
    # A chain: ids 1-2-3 linked through names a, b, plus a separate pair (made up).
    extra = spark.createDataFrame(
        [(900001, "x", "1$", 101, "chain a", 1, "S", 100001),
         (900002, "x", "1$", 102, "chain a", 1, "S", 100002),
         (900003, "x", "1$", 102, "chain b", 1, "S", 100003),
         (900004, "x", "1$", 103, "chain b", 1, "S", 100004),
         (900005, "x", "1$", 104, "alone", 1, "S", 100005),
         (900006, "x", "1$", None, "chain a", 1, "S", 100006),
         (900007, "x", "1$", 104, None, 1, "S", 100007)], RAW_PRODUCTS)
    raw = raw.unionByName(extra)
    pairs = {(r.supplier_id, r.supplier_name) for r in raw.collect()
             if r.supplier_id is not None and r.supplier_name is not None}
    expected = _components_by_union_find(pairs)
    got = {r.supplier_name: (r.entity_id, r.entity_names, r.entity_ids)
           for r in supplier_entity_components(raw).collect()}
    assert got == expected
    assert got["chain a"] == (101, 2, 3)
