import datetime as dt

from pyspark.sql import functions as F

from cargolake.operators import relational
from cargolake.plans.reports import customer_summary


def test_daily_spread_counts_null_as_a_group_and_rounds_half_up(spark):
    df = spark.createDataFrame([("d1", "a"), ("d1", "a"), ("d1", "a"), ("d1", None), ("d1", None), (None, "a")],
                               "day string, x string")
    row = relational.daily_spread(df, "day", [("x", "x")], total="total", sums=True).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.id, r.total, r.sum_x_total, r.max_x_total, r.min_x_total, r.avg_x_total) == ("d1", 5, 5, 3, 2, 3.0)


def test_daily_spread_does_not_zero_fill_absent_values(spark):
    df = spark.createDataFrame([("d1", 1), ("d1", 2), ("d2", 1), ("d2", 1)], "day string, x int")
    out = {r.id: (r.max_x_total, r.min_x_total, r.avg_x_total)
           for r in relational.daily_spread(df, "day", [("x", "x")]).collect()}
    assert out == {"d1": (1, 1, 1.0), "d2": (2, 2, 2.0)}


def test_greatest_per_key_keeps_the_greatest_id_row(spark):
    df = spark.createDataFrame([(1, 10, "a"), (2, 10, "b"), (3, 11, "c"), (4, None, "d")], "id bigint, k bigint, v string")
    out = sorted(tuple(r) for r in relational.greatest_per_key(df, "k").collect())
    assert out == [(10, 2, "b"), (11, 3, "c")]


def test_lookup_keeps_unmatched_facts(spark):
    fact = spark.createDataFrame([(1, 5), (2, None), (3, 9)], "id bigint, k bigint")
    dim = spark.createDataFrame([(5, "five")], "id bigint, name string")
    out = sorted(tuple(r) for r in relational.lookup(fact, dim, "k", "id", {"name": "name"}).collect())
    assert out == [(1, 5, "five"), (2, None, None), (3, 9, None)]


def test_code_match_is_by_integer_value_and_keeps_greatest_id(spark):
    codes = spark.createDataFrame([(1, 18, "1", "web"), (2, 18, "01", "web2"), (3, 18, "x", "junk"), (4, 17, "1", "other")],
                                  "id bigint, type int, code string, code_desc string")
    fact = spark.createDataFrame([(1, 1), (2, 2)], "id bigint, ch bigint")
    out = sorted(tuple(r) for r in relational.decode_code(fact, relational.code_slice(codes, 18), "ch", "name",
                                                          code_as="code").collect())
    assert out == [(1, 1, "web2", 1), (2, 2, None, None)]


def test_facet_counts_totals_and_values(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 1, None), (1, 2, 5), (2, 1, 5), (None, 3, 3)], "t int, a bigint, b int")
    out = sorted(((r.field, r.value, r.hits) for r in relational.facet_counts(df, F.col("t") == 1, ["a", "b"]).collect()),
                 key=str)
    assert out == sorted([("_total", None, 3), ("a", "1", 2), ("a", "2", 1), ("b", "5", 2), ("b", None, 1)], key=str)


def test_order_by_created_puts_nulls_first_and_breaks_ties_by_key(spark):
    t = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([(3, t), (1, t), (2, None), (4, dt.datetime(2025, 1, 1))], "id bigint, cdt timestamp_ntz")
    out = [(r.rank, r.id) for r in relational.order_by_created(df, 3).orderBy("rank").collect()]
    assert out == [(1, 2), (2, 4), (3, 1)]


def test_query_by_example_ignores_unset_fields_and_never_matches_null(spark):
    df = spark.createDataFrame([(1, 1, 1), (2, 1, None), (3, 1, 1), (4, 2, 1)], "id bigint, dot bigint, state bigint")
    out = [r.id for r in relational.query_by_example(df, {"dot": 1, "state": 1, "name": None}, limit=1).collect()]
    assert out == [1]


def test_recode_uses_the_default_for_unmapped_and_null(spark):
    df = spark.createDataFrame([(1,), (2,), (7,), (None,)], "type int")
    out = [r.label for r in relational.recode(df, "type", {1: "one", 2: "two"}, "other", "label").collect()]
    assert out == ["one", "two", "other", "other"]


def test_customer_summary_boundaries(spark):
    as_of = dt.date(2026, 7, 1)
    rows = []
    for i, days in enumerate([10, 11, 90, 91, 180, 181, 270, 271]):
        last = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time(12))
        rows.append((i, 1, last, 2, 10.0))
    df = spark.createDataFrame(rows, "first_sender_id bigint, total_count bigint, last_sender_cdt timestamp_ntz, "
                                     "x int, total_amount double").withColumn("reg_dt", F.lit(None).cast("timestamp_ntz"))
    r = customer_summary(df, as_of).collect()[0]
    assert (r.active_customer_count, r.sleep_customer_count, r.lose_customer_count) == (1, 2, 1)
    assert r.preserve_rate == 0.625
    assert r.customer_avg_amount == 10.0 and r.avg_customer_bill_count == 1.0


def test_customer_summary_of_empty_input_gives_zero_counts_and_null_ratios(spark):
    df = spark.createDataFrame([], "first_sender_id bigint, total_count bigint, last_sender_cdt timestamp_ntz, "
                                   "reg_dt timestamp_ntz, total_amount decimal(18,2)")
    r = customer_summary(df, dt.date(2026, 7, 1)).collect()[0]
    assert (r.customer_count, r.active_customer_count, r.preserve_rate, r.customer_avg_amount) == (0, 0, None, None)


def test_lookup_via_a_bridge_uses_the_greatest_link(spark):
    bills = spark.createDataFrame([(1, 7), (2, 8), (3, None)], "id bigint, cid bigint")
    links = spark.createDataFrame([(10, 7, 100), (11, 7, 200), (12, 8, 999)], "id bigint, consumer_id bigint, address_id bigint")
    addresses = spark.createDataFrame([(100, "old"), (200, "new")], "id bigint, detail_addr string")
    out = relational.lookup_via(bills, links, addresses, "cid", "consumer_id", "address_id", "id", {"caddress": "detail_addr"})
    assert sorted(tuple(r) for r in out.collect()) == [(1, 7, "new"), (2, 8, None), (3, None, None)]


def test_documents_and_days(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 1, 2, 3, 4, 5), None, "2026-01-02"), (2, None, "x", None)],
                               "id bigint, cdt timestamp_ntz, remark string, day string")
    docs = {r.id: r.doc for r in relational.to_documents(df.drop("day")).collect()}
    assert docs[1] == '{"id":1,"cdt":"2026-01-02 03:04:05"}' and docs[2] == '{"id":2,"remark":"x"}'
    assert [r.day for r in relational.distinct_days(df).collect()] == ["2026-01-02"]


def test_range_labels_are_half_open(spark):
    from cargolake.sources.layout import range_label

    df = spark.createDataFrame([(99,), (100,), (499,), (500,), (None,)], "v int")
    out = [r.l for r in df.select(range_label(F.col("v"), [100, 500]).alias("l")).collect()]
    assert out == ["(,100)", "[100,500)", "[100,500)", "[500,)", None]


def test_null_numbers_can_be_read_as_zero(spark):
    from cargolake.functions.casting import typed_image

    df = spark.createDataFrame([({"id": "1", "order_channel_id": None},)], "image map<string,string>")
    strict = df.select(*typed_image(F.col("image"), "tbl_express_bill")).first()
    zeroed = df.select(*typed_image(F.col("image"), "tbl_express_bill", null_numbers_as_zero=True)).first()
    assert strict.order_channel_id is None and zeroed.order_channel_id == 0 and zeroed.remark is None


def test_count_by_groups_and_whole_table(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert sorted((r.k or "", r["count"]) for r in relational.count_by(df, ["k"]).collect()) == [("", 1), ("a", 2)]
    assert relational.count_by(df).first()["count"] == 3
