import json
import random

from pyspark.sql import functions as F

from cargolake.functions import cdc
from cargolake.operators import decode
from records import canal, frame, ogg


def test_blank_messages_are_dropped_and_others_kept(spark):
    df = frame(spark, [None, "", "   ", "\t", "\n\x0b\x0c\r", "x", "{bad"])
    kept = [r.value for r in decode.drop_blank(df).orderBy("kafka_offset").collect()]
    assert kept == ["x", "{bad"]


def test_only_complete_json_objects_parse_and_the_rest_are_rejects(spark):
    good = ogg("tbl_pkg", "I", 1, after={"id": 7, "w": 1.5, "big": 1000000000000000001, "n": None})
    values = [good, good, '{"table":"SHIPDB.tbl_pkg","af', "not json at all", good + " trailing", "[1,2]", "\t", None]
    df = frame(spark, values)
    parsed = decode.parse_ogg(df).collect()
    assert len(parsed) == 2
    image = parsed[0].after
    assert image == {"id": "7", "w": "1.5", "big": "1000000000000000001", "n": None}
    rejected = sorted(r.kafka_offset for r in decode.rejects(decode.with_ogg_envelope(df)).collect())
    assert rejected == [2, 3, 4, 5]


def test_images_with_any_text_decode_as_python_reads_them(spark):
    rng = random.Random(3)
    # Made-up text values that look like numbers, fields or the ends of objects.
    pieces = [": 5,", ":12}", '"', "\\", ",", "{", "}", '"a":7,', "x", " ", "1.50", ':"', "\n", "é", "[", "]"]
    value = lambda: rng.choice([None, rng.randint(-9, 10**17), round(rng.random(), 3), "".join(rng.choices(pieces, k=rng.randint(0, 6)))])
    images = [{"id": n, **{f"c{k}": value() for k in range(5)}} for n in range(300)]
    rows = decode.parse_ogg(frame(spark, [ogg("tbl_pkg", "I", image["id"], after=image) for image in images])).collect()
    as_text = lambda v: v if v is None or isinstance(v, str) else json.dumps(v)
    assert {int(r.after["id"]): r.after for r in rows} == {i["id"]: {k: as_text(v) for k, v in i.items()} for i in images}


def test_row_image_prefers_after_then_before_and_drops_imageless(spark):
    values = [
        ogg("tbl_pkg", "U", 1, before={"id": 1, "v": "old"}, after={"id": 1, "v": "new"}),
        ogg("tbl_pkg", "D", 2, before={"id": 2, "v": "gone"}),
        ogg("tbl_pkg", "U", 3),
    ]
    rows = decode.ogg_changes(frame(spark, values)).orderBy("seq").collect()
    assert [(r.id, r.image["v"], r.op) for r in rows] == [(1, "new", "update"), (2, "gone", "delete")]


def test_canal_event_gives_one_row_per_element_and_ddl_gives_none(spark):
    values = [
        canal("crm_address", "UPDATE", 100, 5, [{"id": "1"}, {"id": "2"}, {"id": "3"}], old=[{"name": "a"}]),
        canal("crm_customer", "ALTER", 101, 6, None, ddl=True),
        canal("crm_customer", "INSERT", 102, 7, []),
    ]
    rows = decode.parse_canal(frame(spark, values, "crm")).orderBy("row_pos").collect()
    assert [(r.row_pos, r.data["id"], r.old) for r in rows] == [(0, "1", {"name": "a"}), (1, "2", None), (2, "3", None)]
    changes = decode.canal_changes(frame(spark, values, "crm")).collect()
    assert {r.table_name for r in changes} == {"tbl_address"}
    assert changes[0].seq.startswith("0000000000100:0000000000000000005:")


def test_table_names_and_operations_normalize(spark):
    df = spark.createDataFrame(
        [("SHIPDB.tbl_pkg", "crm_customer", "I"), ("SHIPDB.GG_HEARTBEAT", "tbl_x", "DELETE"),
         ("A.B.tbl_y", "crmx", "u"), (None, None, None)],
        "raw string, canal string, op string",
    )
    out = df.select(cdc.ogg_table_name(F.col("raw")), cdc.canal_table_name(F.col("canal")),
                    cdc.normalize_op(F.col("op"))).collect()
    assert [tuple(r) for r in out] == [
        ("tbl_pkg", "tbl_customer", "insert"),
        ("GG_HEARTBEAT", "tbl_x", "delete"),
        ("tbl_y", "crmx", "insert"),
        (None, None, "insert"),
    ]


def test_prefilter_reads_only_the_table_field(spark):
    values = [ogg("tbl_waybill", "I", 1, after={"id": 1}), ogg("tbl_pkg", "I", 2, after={"id": 2}),
              '{"table":"SHIPDB.tbl_waybill","af', None, ogg("tbl_express_bill", "D", 3, before={"id": 3})]
    kept = decode.prefilter_tables(frame(spark, values), ["tbl_express_bill", "tbl_waybill"])
    assert sorted(r.kafka_offset for r in kept.collect()) == [0, 4]


def test_spread_repartitions_only_if_the_session_asks_for_it(spark):
    from cargolake.sources.topics import DECODE_PARTITIONS_CONF, spread

    few = spark.range(10).coalesce(1)
    assert spread(few).rdd.getNumPartitions() == 1
    spark.conf.set(DECODE_PARTITIONS_CONF, "3")
    assert spread(few).rdd.getNumPartitions() == 3
    spark.conf.unset(DECODE_PARTITIONS_CONF)


def test_numbers_stay_as_written_and_only_one_object_counts(spark):
    good = '{"table":"S.tbl_pkg","op_type":"I","pos":"1","after":{"id":1,"a":1.50,"b" : 1E3 ,"c":"x\\": 2.50,"}}'
    values = [good, good + good, good.replace('"', "'"), good + " x", good + "\r"]
    rows = decode.with_ogg_envelope(frame(spark, values)).orderBy("kafka_offset").collect()
    assert [r._parsable for r in rows] == [True, False, False, False, True]
    assert rows[0]._env.after == {"id": "1", "a": "1.50", "b": "1E3", "c": 'x": 2.50,'}


def test_totals_stand_also_without_rows(spark):
    from pyspark.sql import functions as F

    from cargolake.operators.relational import facet_counts, with_total

    empty = spark.createDataFrame([], "k string, n long")
    assert [tuple(r) for r in with_total(empty, "k").collect()] == [("*", 0)]
    assert [tuple(r) for r in facet_counts(empty, F.lit(True), ["k"]).collect()] == [("_total", None, 0)]


def test_a_quoted_event_time_does_not_reject_a_canal_event(spark):
    """The event is made up for the test."""
    event = '{"data":[{"id":"7"}],"es":"1700000000000","id":"5","isDdl":false,"table":"crm_customer","type":"INSERT"}'
    (row,) = decode.parse_canal(frame(spark, [event], topic="crm")).collect()
    assert (row.es, row.batch_id, row.data) == (1700000000000, 5, {"id": "7"})
