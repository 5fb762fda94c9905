"""The audit questions and the product-export reader, checked against a plain-Python version.

The plain version reads nested text with ``ast.literal_eval`` (which never runs code) and
applies each rule row by row; it is slow but obviously right, so the Spark plans must agree
with it on the sf0.01 tables and on the tables full of nulls, repeats and malformed text.
"""

from __future__ import annotations

import ast
import math
import os

import numpy as np
import pandas as pd
import pytest

from shoplens import jobs
from shoplens.plans import audit

NA = {"", "NA", "N/A", "n/a", "NaN", "nan", "-nan", "NULL", "null", "None", "<NA>", "#N/A"}


def missing(v) -> bool:
    if v is None:
        return True
    if isinstance(v, float):
        return math.isnan(v)
    if isinstance(v, str):
        return v in NA
    return False


def literal(text, shape):
    """Reference reader: the value if the text is a literal of ``shape``, else None."""
    if missing(text):
        return None
    try:
        value = ast.literal_eval(text)
    except Exception:
        return None

    def str_list(x):
        return isinstance(x, list) and all(e is None or isinstance(e, str) for e in x)

    if shape == "categories":
        ok = isinstance(value, list) and all(e is None or str_list(e) for e in value)
    elif shape == "salesRank":
        ok = isinstance(value, dict) and all(
            isinstance(k, str) and (v is None or (type(v) is int and -2**31 <= v < 2**31))
            for k, v in value.items())
    else:
        ok = isinstance(value, dict) and all(
            isinstance(k, str) and (v is None or str_list(v)) for k, v in value.items())
    return value if ok else None


def number(text):
    if missing(text):
        return None
    try:
        v = float(text.strip(" "))
    except ValueError:
        return None
    return None if math.isnan(v) else v


def round2(x):
    return None if x is None else float(np.round(x, 2))


def load(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_super_category_counts(spark, data_dir):
    pt = load(data_dir, "product_text")
    tops = []
    for text in pt["categories"]:
        v = literal(text, "categories")
        top = v[0][0] if v and v[0] else None
        tops.append(top if top is not None else "")
    expected = pd.Series(tops).value_counts()
    got = jobs.super_category_counts(spark, data_dir).collect()
    assert {r.super_category: r.n_products for r in got} == expected.to_dict()
    order = [(-r.n_products, r.super_category.encode("utf-8")) for r in got]
    assert order == sorted(order)


def test_parse_errors_and_scan(spark, data_dir):
    pt = load(data_dir, "product_text")
    expected = []
    for row in pt.itertuples(index=False):
        if not missing(row.price) and number(row.price) is None:
            try:
                float(row.price.strip(" "))
            except ValueError:
                expected.append((row.asin, "price", row.price))
        for col in ("categories", "salesRank", "related"):
            text = getattr(row, col)
            if not missing(text) and literal(text, col) is None:
                expected.append((row.asin, col, text))
    got = [tuple(r) for r in jobs.product_text_parse_errors(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

    scanned = jobs.product_text_scan(spark, data_dir).collect()
    assert len(scanned) == len(pt)
    by_key = {}
    for row in pt.itertuples(index=False):
        by_key.setdefault(row.asin, []).append(row)
    for got_row in scanned:
        if got_row.asin is None or len(by_key.get(got_row.asin, [])) != 1:
            continue
        src = by_key[got_row.asin][0]
        assert got_row.categories == literal(src.categories, "categories")
        rank = literal(src.salesRank, "salesRank")
        assert (got_row.salesRank or None) == (rank or None) or got_row.salesRank == rank
        assert got_row.related == literal(src.related, "related")
        assert got_row.price == number(src.price)


def test_missing_value_report(spark, data_dir):
    expected = {}
    for table, name in (("reviews", "reviews"), ("products", "product_text")):
        df = load(data_dir, name)
        for col in df.columns:
            share = 100.0 * sum(missing(v) for v in df[col]) / len(df)
            expected[(table, col)] = round2(share)
    got = {(r.table_name, r.column_name): r.pct_missing
           for r in jobs.missing_value_report(spark, data_dir).collect()}
    assert got == pytest.approx(expected)


def _pairs(data_dir):
    pt = load(data_dir, "product_text")
    rv = load(data_dir, "reviews")
    prices = pd.DataFrame({"asin": pt["asin"], "price": [number(p) for p in pt["price"]]})
    ratings = pd.DataFrame({"asin": rv["asin"], "overall": rv["overall"]})
    pairs = ratings.dropna(subset=["asin"]).merge(prices.dropna(subset=["asin"]), on="asin")
    return pairs.dropna(subset=["price", "overall"])


def test_price_rating_correlation(spark, data_dir):
    pairs = _pairs(data_dir)
    expected = round2(float(np.corrcoef(pairs["price"], pairs["overall"])[0, 1]))
    got = jobs.price_rating_correlation(spark, data_dir).collect()[0].correlation
    assert got == pytest.approx(expected, abs=1e-12)


def test_price_distribution(spark, data_dir):
    pt = load(data_dir, "product_text")
    prices = sorted(p for p in (number(t) for t in pt["price"]) if p is not None)
    row = jobs.price_distribution(spark, data_dir).collect()[0]
    assert row.mean == pytest.approx(round2(float(np.mean(prices))))
    assert row.std == pytest.approx(round2(float(np.std(prices, ddof=1))))
    assert row.min == round2(prices[0]) and row.max == round2(prices[-1])
    n = len(prices)
    below = sum(p <= row.median + 0.005 for p in prices)
    above = sum(p >= row.median - 0.005 for p in prices)
    assert below >= 0.49 * n and above >= 0.49 * n


def test_dangling_checks(spark, data_dir):
    pt = load(data_dir, "product_text")
    keys = {k for k in pt["asin"] if not missing(k)}
    reviews = load(data_dir, "reviews")
    review_flag = int(any(missing(a) or a not in keys for a in reviews["asin"]))
    related_flag = 0
    for text in pt["related"]:
        value = literal(text, "related")
        for lst in (value or {}).values():
            if any(e is None or e not in keys for e in (lst or [])):
                related_flag = 1
    assert jobs.dangling_review_check(spark, data_dir).collect()[0].has_dangling == review_flag
    assert jobs.dangling_related_check(spark, data_dir).collect()[0].has_dangling == related_flag


def test_dangling_checks_are_zero_when_clean(spark):
    pt = spark.createDataFrame(
        [("A", "{'also_viewed': ['B']}"), ("B", "{'also_bought': ['A'], 'x': []}")],
        "asin string, related string")
    reviews = spark.createDataFrame([("A", 5.0), ("B", 4.0)], "asin string, overall double")
    assert audit.dangling_review_check(reviews, pt).collect()[0].has_dangling == 0
    assert audit.dangling_related_check(pt).collect()[0].has_dangling == 0
    reviews_null = spark.createDataFrame([("A", 5.0), (None, 4.0)], "asin string, overall double")
    assert audit.dangling_review_check(reviews_null, pt).collect()[0].has_dangling == 1


def test_catalog_audit_from_csv(spark, tmp_path):
    # Made-up export rows for the test, including a quoted field with doubled quotes,
    # NA tokens, a truncated literal and a Python-escaped name.
    (tmp_path / "reviews.csv").write_text(
        "reviewerID,asin,overall,reviewText\n"
        "R1,A,5.0,\"great, \"\"really\"\"\"\n"
        "R2,A,3.0,NA\n"
        "R3,B,2.0,ok\n"
        "R4,Z,1.0,\n", encoding="utf-8")
    (tmp_path / "products.csv").write_text(
        "asin,price,categories,related\n"
        "A,10.0,\"[['Office', 'Pens']]\",\"{'also_viewed': ['B', 'Q']}\"\n"
        "B, 20.0,\"[[u'Caf\\xe9']]\",NA\n"
        "C,N/A,\"[['Office'\",\n", encoding="utf-8")
    rows = audit.catalog_audit(spark, str(tmp_path / "reviews.csv"),
                               str(tmp_path / "products.csv")).collect()
    got = {(r.question, r.item): r.value for r in rows}
    assert got[("q1", "reviews.reviewText")] == 50.0
    assert got[("q1", "products.price")] == pytest.approx(33.33)
    assert got[("q1", "products.related")] == pytest.approx(66.67)
    assert got[("q3", "mean")] == 15.0 and got[("q3", "max")] == 20.0
    assert got[("q4", "Office")] == 1.0 and got[("q4", "Café")] == 1.0 and got[("q4", "")] == 1.0
    assert got[("q5", "has_dangling")] == 1.0 and got[("q6", "has_dangling")] == 1.0
    out = tmp_path / "out"
    elapsed = audit.write_audit_document(spark, str(tmp_path / "reviews.csv"),
                                         str(tmp_path / "products.csv"), str(out))
    assert elapsed > 0
    doc = spark.read.json(str(out / "audit")).collect()[0]
    assert doc.q5 == 1 and doc.q6 == 1 and doc.q3["50%"] in (10.0, 20.0)
    answers = {(r.question, r.item): r.value
               for r in spark.read.parquet(str(out / "answers")).collect()}
    assert answers == pytest.approx(got)
    quarantine = spark.read.parquet(str(out / "quarantine")).collect()
    assert [(r.asin, r.column_name) for r in quarantine] == [("C", "categories")]


def test_line_breaks_in_exports_are_an_option(spark, tmp_path):
    path = tmp_path / "reviews.csv"
    path.write_text('asin,reviewText\n A ,"two\nlines"\n', encoding="utf-8")
    assert [tuple(r) for r in audit.read_export_csv(spark, str(path), multi_line=True).collect()] == [
        (" A ", "two\nlines")]
    with pytest.raises(ValueError, match="multi_line"):
        audit.read_export_csv(spark, str(path))
    path.write_text("asin,reviewText\n" + "A,good\n" * 50_000, encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64KB")
    try:
        rows = audit.read_export_csv(spark, str(path))
        assert rows.count() == 50_000 and rows.rdd.getNumPartitions() > 2
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
