"""Bodies, amounts and event times that only look valid."""

from pyspark.sql import functions as F

from tallyflow.functions.event_time import with_event_time
from tallyflow.functions.json_body import body_fields
from tallyflow.functions.money import amount_from
from tallyflow.operators.ingest import accepted, classify, decoded_fields
from tallyflow.operators.reports import custom_dimension_rollup
from tallyflow.schemas import TOPIC_RECORD


def test_only_decimal_numbers_are_amounts(spark):
    cases = {"12.50": 12.5, "-3": -3.0, "1e3": 1000.0, ".5": 0.5, "NaN": None, "12f": None, "0x1p3": None, "Infinity": None, "": None}
    df = spark.createDataFrame([({"amount": text},) for text in cases], "fields map<string,string>")
    got = {r.text: r.amount for r in df.select(F.col("fields.amount").alias("text"), amount_from(F.col("fields")).alias("amount")).collect()}
    assert got == cases


def test_a_final_line_feed_is_no_event_time(spark):
    df = spark.createDataFrame([("2025-11-01T10:00:00Z",), ("2025-11-01T10:00:00Z\n",), ("2025-11-01\n",)], "text string")
    assert [r.at is None for r in with_event_time(df, "text", "at").collect()] == [False, True, True]


def test_a_body_is_one_json_object(spark):
    good = {'{"a":1}': "1", ' {"a":null} \n': None, "{}": None, '{"a":"x"}': "x", '{"a":{"b":[1,2]}}': '{"b":[1,2]}'}
    bad = ['{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1}x}', '{"a":1}] {"b":2}', '{"a":NaN}', '{"a":-Infinity}', "{'a':1}", "[1]", "null", '"order"', "7", "", '{"a":1']
    df = spark.createDataFrame([(t,) for t in [*good, *bad]], "text string")
    got = {r.text: r.f for r in df.select("text", body_fields(F.col("text")).alias("f")).collect()}
    assert {t: f.get("a") for t, f in got.items() if f is not None} == good
    assert {t for t, f in got.items() if f is None} == set(bad)


def test_numbers_are_given_as_written(spark):
    bodies = ['{"amount":12.50,"user_id":7}', '{"amount": 1e3}', '{"amount":"12.50"}', '{"data":{"amount":1.0},"amount":2.0}', '{"amount":100}', '{"data":{"amount":53.0},"amount":"53.00"}']
    rows = [("order_topic", 0, i, None, bytearray(b, "utf-8")) for i, b in enumerate(bodies)]
    got = decoded_fields(spark.createDataFrame(rows, TOPIC_RECORD)).orderBy("offset").collect()
    assert [r.amount for r in got] == ["12.50", "1e3", "12.50", "2.0", "100", "53.00"]


def test_a_fee_that_is_no_number_counts_as_zero(spark):
    rows = [("order_topic", 0, i, None, bytearray(f'{{"event_time":"2025-11-01","shipping_fee":{fee}}}', "utf-8")) for i, fee in enumerate(['"NaN"', '"Infinity"', '"12d"', '"2.50"', "1"])]
    got = custom_dimension_rollup(accepted(classify(spark.createDataFrame(rows, TOPIC_RECORD)))).collect()
    assert [r.total_shipping_fee for r in got] == [3.5]
