"""Landing-file scans over small files written by the test (odd rows included; all content is made up)."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.landing_load import landing_feeds
from tallyhouse.sources.landing import landing_files
from tallyhouse.sources.scans import (KNOWN_OBJECT, OBJECT_END, UNKNOWN_KEY, LandingFileError, order_files, scan_csv, scan_orders_auto,
                                      scan_orders_json_array, scan_orders_json_lines)

COLS = ["customer_id", "first_name", "last_name", "email", "signup_date", "country"]


def write(folder, rel, text):
    path = os.path.join(folder, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_by_header_name_with_quotes_and_short_rows(spark):
    base = tempfile.mkdtemp(prefix="scan-")
    a = write(base, "landing/customers/customers_20251206.csv",
              'customer_id,first_name,last_name,email,signup_date,country\n'
              '1,  Ada ,"Lind, Jr",ada@example.com,2025-01-05,US\n'
              '2,"Bo ""B""","multi\nline",,2025-02-10,\n'
              '3,Cy\n')
    b = write(base, "landing/customers/customers_20251207.csv",
              "country,customer_id,last_name,first_name,signup_date\nCA,1,Reyes,Ada,2025-01-05\n")
    rows = {(r.ds.isoformat(), r.line): r for r in scan_csv(spark, [a, b], COLS).collect()}
    assert rows[("2025-12-06", 1)].first_name == "  Ada " and rows[("2025-12-06", 1)].last_name == "Lind, Jr"
    assert rows[("2025-12-06", 2)].first_name == 'Bo "B"' and rows[("2025-12-06", 2)].last_name == "multi\nline"
    assert rows[("2025-12-06", 2)].email is None and rows[("2025-12-06", 3)].country is None
    assert rows[("2025-12-07", 1)].country == "CA" and rows[("2025-12-07", 1)].email is None
    assert len(rows) == 4


def test_csv_failures(spark):
    base = tempfile.mkdtemp(prefix="scan-")
    empty = write(base, "landing/customers/customers_20251208.csv", "")
    with pytest.raises(LandingFileError):
        scan_csv(spark, [empty], COLS)
    long_row = write(base, "landing/customers/customers_20251209.csv", "customer_id,first_name\n1,Ada,extra\n")
    with pytest.raises(LandingFileError):
        scan_csv(spark, [long_row], COLS)


def test_json_layouts_agree_and_blank_lines_are_skipped(spark):
    base = tempfile.mkdtemp(prefix="scan-")
    objs = ['{"order_id":100,"order_timestamp":"2025-12-06T09:00:00","customer_id":1,"product_id":10,'
            '"quantity":2,"total_amount":15.00,"currency":"USD","status":"placed"}',
            '{"order_id":101,"order_timestamp":null,"customer_id":2,"product_id":11,'
            '"quantity":2.5,"total_amount":1.005,"currency":" USD","status":null}']
    arr = write(base, "landing/orders/orders_20251206.json", "[\n" + ",\n".join(objs) + "\n]")
    lines = write(base, "landing/orders/orders_20251207.json", "\n" + objs[0] + "\n\n" + objs[1] + "\n")
    empty = write(base, "landing/orders/orders_20251208.json", "")
    got = sorted((r.ds.isoformat(), r.position, r.order_id, r.quantity, r.total_amount, r.currency)
                 for r in scan_orders_auto(spark, [arr, lines, empty]).collect())
    assert got == [("2025-12-06", 1, 100, "2", "15.00", "USD"), ("2025-12-06", 2, 101, "2.5", "1.005", " USD"),
                   ("2025-12-07", 1, 100, "2", "15.00", "USD"), ("2025-12-07", 2, 101, "2.5", "1.005", " USD")]


def test_unknown_json_key_fails(spark):
    base = tempfile.mkdtemp(prefix="scan-")
    bad = write(base, "landing/orders/orders_20251206.json", '{"order_id":1,"coupon":"X"}\n')
    with pytest.raises(LandingFileError):
        scan_orders_json_lines(spark, [bad])


def test_landing_listing(spark):
    base = tempfile.mkdtemp(prefix="scan-")
    for rel in ("landing/customers/customers_20251206.csv", "landing/orders/orders_20251206.json",
                "landing/orders/orders_20251299.json", "landing/orders/notes.txt",
                "landing/products/products_20251301.csv", "landing/products/products_20251207.csv"):
        write(base, rel, "")
    got = sorted((r.feed, r.ds.isoformat(), r.path) for r in landing_files(
        spark, base, __import__("datetime").date(2025, 12, 1), __import__("datetime").date(2025, 12, 6)).collect())
    assert got == [("customers", "2025-12-06", "landing/customers/customers_20251206.csv"),
                   ("orders", "2025-12-06", "landing/orders/orders_20251206.json")]


def test_overlong_rows_with_empty_cells_fail_too(spark):
    base = tempfile.mkdtemp(prefix="scan-")
    for day, row in ((1, "2,Bo,,lost"), (2, "1,Ada,"), (3, '1,"A,B",x')):
        path = write(base, f"landing/customers/customers_2025121{day}.csv", f"customer_id,first_name\n{row}\n")
        with pytest.raises(LandingFileError):
            scan_csv(spark, [path], COLS)
    fine = write(base, "landing/customers/customers_20251215.csv", 'customer_id,first_name\n1,"Ada, B"\n2\n')
    assert scan_csv(spark, [fine], COLS).count() == 2


def test_headers_are_found_per_file_also_without_rows(spark):
    base = tempfile.mkdtemp(prefix="scan files-")  # a space in the path
    texts = {1: "customer_id,country\n", 2: "\n\n", 3: "", 4: "country,shoe_size\nUS,40\nCA,41\n", 5: "\ufeffcountry, customer_id\nUS,7\n",
             6: ",".join([*COLS, "more"]) + "\n1\n"}
    paths = [write(base, f"landing/customers/customers_2025120{day}.csv", text) for day, text in texts.items()]
    got = {(r.ds.day, r.line, r.customer_id, r.country, r.broken) for r in scan_csv(spark, paths, COLS, strict=False).collect()}
    assert got == {(2, 0, None, None, True), (3, 0, None, None, True), (4, 0, None, None, True), (5, 1, "7", "US", False), (6, 0, None, None, True)}
    assert scan_csv(spark, [], COLS).count() == 0


def test_unknown_keys_are_told_from_texts_that_look_like_them(spark):
    base = tempfile.mkdtemp(prefix="scan-")
    texts = {1: r'{"order_id":1,"status":"a\"coupon\":1"}', 2: '[{"order_id":2,\n"status":"coupon"},\n{"order_id":3,"coupon" : null}]',
             3: '{"order_id":4,"status":"x: {y}"}', 4: "\n \n", 5: '\n  [\n{"order_id":5}]', 6: '{"order_id":6,"status":"' + "z" * 300_000 + '"}'}
    paths = [write(base, f"landing/orders/orders_2025120{day}.json", text) for day, text in texts.items()]
    assert {(f.path[-6], f.is_array, f.unknown_key) for f in order_files(spark, paths)} == {
        ("1", False, None), ("2", True, '"coupon"'), ("3", False, None), ("5", True, None), ("6", False, None)}
    got = sorted((r.ds.day, r.position, r.order_id, r.broken) for r in scan_orders_auto(spark, paths, strict=False).collect())
    assert got == [(1, 1, 1, False), (2, 0, None, True), (3, 1, 4, False), (4, 0, None, True), (5, 1, 5, False), (6, 1, 6, False)]


def an_order(number, status="placed", amount="12.50"):
    return (f'{{"order_id": {number}, "order_timestamp": null, "customer_id": 1, "product_id": 2, "quantity": 1e1, '
            f'"total_amount": {amount}, "currency": "USD", "status": "{status}"}}')


def test_arrays_in_any_form_give_the_same_orders(spark):
    base = tempfile.mkdtemp(prefix="scan-")
    objs = [an_order(1), an_order(2, r"a\": 1.50, }] {", "-0.10"), an_order(3, "[", "7")]
    forms = ["[\n" + ",\n".join(objs) + "\n]\n", "[" + ", ".join(objs) + "]", "\ufeff [ \n\n" + " ,\n\n".join(objs) + "\n ] ",
             ("[" + ",".join(objs) + "]").replace(", \"", ",\n  \"").replace("{\"order", "{\n  \"order"), "[\n" + "\n,".join(objs) + "\n]"]
    paths = [write(base, f"landing/orders/orders_2025120{i}.json", text) for i, text in enumerate(forms, 1)]
    paths.append(write(base, "landing/orders/orders_20251209.json", "[\n]"))
    assert [f.by_line for f in sorted(order_files(spark, paths), key=lambda f: f.path)] == [True, False, True, False, False, True]
    want = [(1, 1, "1e1", "12.50", "placed"), (2, 2, "1e1", "-0.10", 'a": 1.50, }] {'), (3, 3, "1e1", "7", "[")]
    for scan in (scan_orders_json_array, scan_orders_auto):
        got = sorted((r.ds.day, r.position, r.order_id, r.quantity, r.total_amount, r.status) for r in scan(spark, paths).collect())
        assert got == [(day, *row) for day in range(1, 6) for row in want]


@pytest.mark.parametrize("text", ["[\n{0}\n{0}\n]", "[\n{0},\n]", "[\n{0},\n{0}", "[\n{1}\n]", "[{1}]"])
def test_damaged_arrays_fail_or_are_marked(spark, text):
    """Made-up damage: a missing comma, one too many, no end, a value that is no JSON."""
    path = write(tempfile.mkdtemp(prefix="scan-"), "landing/orders/orders_20251206.json", text.format(an_order(1), an_order(2, amount="1x")))
    with pytest.raises(Exception, match="(?i)malformed"):
        scan_orders_json_array(spark, [path]).collect()
    assert any(r.broken for r in scan_orders_auto(spark, [path], strict=False).collect())


@pytest.mark.parametrize("array", ["[\n%s,\n%s\n]", "[%s, %s]"])
@pytest.mark.parametrize("more", ['{"order_id": 3', an_order(3), "]", "[]"])
def test_arrays_with_more_text_after_them_are_damaged(spark, array, more):
    """Made-up damage: a cut order, a whole one, another bracket or another array after the end."""
    path = write(tempfile.mkdtemp(prefix="scan-"), "landing/orders/orders_20251206.json", array % (an_order(1), an_order(2)) + "\n" + more)
    with pytest.raises(Exception, match="(?i)malformed"):
        scan_orders_auto(spark, [path]).collect()
    assert any(r.broken for r in scan_orders_auto(spark, [path], strict=False).collect())


def test_no_task_parses_an_array_without_its_end(spark):
    """However large the damaged file is, its text is only looked through line by line."""
    path = write(tempfile.mkdtemp(prefix="scan-"), "landing/orders/orders_20251206.json", f'[\n{an_order(1)}\n]\n{{"order_id": 2')
    orders = scan_orders_auto(spark, [path], strict=False)
    assert "FileScan" not in orders._jdf.queryExecution().executedPlan().toString()
    assert [(r.ds.day, r.order_id, r.broken) for r in orders.collect()] == [(6, None, True)]


@pytest.mark.parametrize("between", [",\n", ", "])
def test_an_array_is_read_a_few_times_and_not_once_per_number(spark, between):
    path = write(tempfile.mkdtemp(prefix="scan-"), "landing/orders/orders_20251206.json",
                 f"[{between[1:]}" + between.join(an_order(i) for i in range(2000)) + f"{between[1:]}]")

    def read():
        return sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())

    before = read()
    assert len(scan_orders_json_array(spark, [path]).collect()) == 2000
    assert read() - before < 10 * os.path.getsize(path)


def test_numbering_rows_does_not_shuffle_them(spark):
    base = tempfile.mkdtemp(prefix="scan-")
    array = write(base, "landing/orders/orders_20251206.json", "[\n" + ",\n".join(an_order(i) for i in range(1, 2001)) + "\n]")
    lines = write(base, "landing/orders/orders_20251207.json", "\n".join(an_order(i) for i in range(1, 2001)))
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.maxPartitionBytes": "50000"}
    before = {key: spark.conf.get(key) for key in limits}
    try:
        for key, value in limits.items():
            spark.conf.set(key, value)
        orders = scan_orders_auto(spark, [array, lines])
        assert "SortMergeJoin" not in orders._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.ds.day, r.position, r.order_id) for r in orders.collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert got == [(day, i, i) for day in (6, 7) for i in range(1, 2001)]


def test_one_search_finds_whole_objects_with_known_keys(spark):
    """Made-up lines, whole, cut and odd: the search must agree with those for an object's end and for an unknown key."""
    whole = [an_order(1), an_order(2, r"a\": 1.50, }] {") + " , ", '{}', '{"status" : "status", "currency":"order_id"},', '{"status":"x","coupon":1}',
             '{"status":"coupon"}', '{"status":{"order_id":1}}', '{"order_id":["status", null]}\t', r'{"order\u005fid":1}', '{"order_id":1}]', '{"order_id":1},,', "[", "]", "x"]
    lines = spark.createDataFrame([(line[:n],) for line in whole for n in range(1, len(line) + 1)], "line string")
    end, key, known = (F.regexp_extract("line", search, 1) for search in (OBJECT_END, UNKNOWN_KEY, KNOWN_OBJECT))
    found = lines.select("line", F.when(key == "", end).otherwise("").alias("want"), known.alias("known")).collect()
    assert [row for row in found if row.want != row.known] == []
    assert {row.line for row in found if row.known} >= {whole[0], whole[1], whole[3], whole[5], whole[7]}


def test_landing_feeds_number_their_rows_without_a_shuffle(spark):
    base = tempfile.mkdtemp(prefix="scan-")
    write(base, "landing/customers/customers_20251206.csv", "customer_id,first_name\n1,Ada\n2,Bo\n")
    write(base, "landing/products/products_20251206.csv", "product_id,product_name\n2,Pen\n")
    write(base, "landing/orders/orders_20251206.json", f"[\n{an_order(7)},\n{an_order(8)}\n]")
    day, key = datetime.date(2025, 12, 6), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "-1")
        feeds = landing_feeds(spark, base, day, day)
        for feed, ids in ((feeds.customers, [1, 2]), (feeds.products, [2]), (feeds.orders, [7, 8])):
            assert "SortMergeJoin" not in feed._jdf.queryExecution().executedPlan().toString()
            assert sorted((r.record_id, r[2]) for r in feed.collect()) == list(enumerate(ids, 1))
    finally:
        spark.conf.set(key, before)
