"""Ingest against a plain-Python reading of every record, on the sample and odd tables."""

import duckdb
import pytest

from fraudlens.operators import ingest as ig
from fraudlens.sources.tables import read_table
from fraudlens.sources.topic import RECORD_SCHEMA
from tests import python_model as pm

POS = ["topic", "partition", "offset"]


def _records(tables_dir):
    return duckdb.connect().execute(
        f"SELECT topic, \"partition\", \"offset\", value FROM read_parquet('{tables_dir}/txn_messages.parquet')"
    ).fetchall()


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def test_route_matches_python_json(spark, tables):
    want = {(t, p, o): pm.route(v) for t, p, o, v in _records(tables)}
    got = {(r.topic, r.partition, r.offset): r.error_type
           for r in ig.route_errors(read_table(spark, tables, "txn_messages")).select(*POS, "error_type").collect()}
    assert got == want


def test_parse_and_standard_ingest_match_python(spark, tables):
    want_parsed, want_accepted = {}, set()
    for t, p, o, v in _records(tables):
        err, obj = pm.decode(v)
        if err:
            continue
        f = pm.fields(obj)
        want_parsed[(t, p, o)] = f
        if not pm.standard_failures(f):
            want_accepted.add((t, p, o))
    parsed = ig.parse_messages(read_table(spark, tables, "txn_messages")).toPandas()
    assert len(parsed) == len(want_parsed)
    for row in parsed.itertuples(index=False):
        f = want_parsed[(row.topic, row.partition, row.offset)]
        for k in ("transaction_id", "card_id", "location", "merchant_category"):
            assert getattr(row, k) == f[k] or (getattr(row, k) is None and f[k] is None)
        assert (row.amount == f["amount"]) or (f["amount"] is None and row.amount != row.amount)
        if f["event_time"] is None:
            assert row.event_time is None or row.event_time != row.event_time
        else:
            assert row.event_time.tz_localize(None) == f["event_time"].replace(tzinfo=None)
            assert row.offset_minutes == f["offset_minutes"]
    accepted = ig.ingest_standard(read_table(spark, tables, "txn_messages")).select(*POS).collect()
    assert {tuple(r) for r in accepted} == want_accepted


def test_strict_cleaning(spark):
    # made-up payloads for the boundary cases of the strict rules
    rows = [
        ("t", 0, 1, b'{"transaction_id": "{0237181F-C786-1D93-5CC5-1FF2002C7079}", "card_id": "  CARD-1  ", '
                    b'"amount": 10.126, "timestamp": "2025-03-03T00:01:22Z", "location": "", "merchant_category": ""}'),
        ("t", 0, 2, b'{"transaction_id": "urn:uuid:0237181f-c786-1d93-5cc5-1ff2002c7079", "card_id": "C", '
                    b'"amount": 2.675, "timestamp": "2025-03-03T00:01:22+05:00", "location": "x", "merchant_category": "y"}'),
        ("t", 0, 3, b'{"transaction_id": "txn-1", "card_id": "   ", "amount": 1000000.01, '
                    b'"timestamp": "2025-02-30T00:00:00Z", "location": null, "merchant_category": "y"}'),
    ]
    df = spark.createDataFrame([(None, bytearray(v), t, p, o, None, 0) for t, p, o, v in rows],
                               "key binary, value binary, topic string, partition int, offset bigint, "
                               "timestamp timestamp, timestampType int")
    got = {r.offset: r for r in ig.validate_strict(ig.parse_messages(df)).collect()}
    assert got[1].valid and got[1].card_id == "CARD-1" and got[1].amount == 10.13
    assert got[2].valid and got[2].amount == 2.67
    assert not got[3].valid
    assert got[3].failed_fields == ["transaction_id", "card_id", "amount", "timestamp", "location"]


def test_dead_letters_cover_every_rejected_record(spark, sf001):
    records = read_table(spark, sf001, "txn_messages")
    accepted, letters = ig.ingest_strict_split(records)
    keys = letters.select(*POS).collect()
    assert len(keys) == len(set(keys))
    assert accepted.count() + len(keys) == records.count()
    processing = letters.filter("error_type = 'ProcessingError'").select("original_message").collect()
    assert all(len(r.original_message) <= 500 for r in processing)


def test_json_edge_cases_match_python(spark):
    good = ('"transaction_id": "0237181f-c786-1d93-5cc5-1ff2002c7079", "card_id": "CARD-1", "amount": 10.5, '
            '"timestamp": "2025-03-03T00:01:22Z", "location": "x", "merchant_category": "y"')
    # made-up payloads exercising JSON validity: non-finite numbers, trailing text, other value kinds
    payloads = [
        "{" + good + "}",
        "{" + good + ', "extra": NaN}',
        "{" + good.replace("10.5", "NaN") + "}",
        "{" + good.replace("10.5", "-Infinity") + "}",
        "{" + good + "} trailing",
        "{" + good + "}\n",
        "[1, 2] x",
        "[1, 2]",
        '"text"',
        '"text" more',
        "12",
        "12 13",
        "true",
        "null",
        "{" + good + ', "transaction_id": "dup"}',
        "{" + good + "}}",
        "[1, [2]]]",
        "{" + good.replace('"x"', '"a } b { c"') + "}",
        "",
        "   ",
    ]
    rows = [(None, bytearray(p.encode()), "t", 0, i, None, 0) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestampType int")
    got = {r.offset: r.error_type for r in ig.route_errors(df).collect()}
    want = {i: pm.route(p.encode()) for i, p in enumerate(payloads)}
    assert got == want
    amounts = {r.offset: r.amount for r in ig.parse_messages(df).collect()}
    assert amounts[2] != amounts[2] and amounts[3] == float("-inf")


def test_the_amount_is_the_last_value_of_the_field_itself(spark):
    # made-up payloads with bare words that are no JSON numbers
    payloads = {'{"amount":NaN,"card_id":"c","amount":5}': 5.0, '{"amount":5,"extra":{"amount":NaN}}': 5.0,
                '{"amount":5,"amount":Infinity}': float("inf"), '{"amount":-Infinity,"location":NaN}': float("-inf"),
                '{"amount":"5","list":[NaN,Infinity]}': 5.0, '{"extra":NaN}': None}
    rows = [(None, bytearray(p.encode()), "t", 0, i, None, 0) for i, p in enumerate(payloads)]
    parsed = ig.parse_messages(spark.createDataFrame(rows, RECORD_SCHEMA)).orderBy("offset").collect()
    assert [r.amount for r in parsed] == list(payloads.values())
    assert all(r.location is None for r in parsed)


def test_only_one_json_value_and_exact_ids_are_accepted(spark):
    from datetime import datetime

    from fraudlens.sources.tables import SCHEMAS

    # made-up payloads around one valid transaction
    good = ('{"transaction_id":"%s","card_id":"CARD-A","amount":5,"timestamp":"2025-03-03T03:00:00Z",'
            '"location":"x","merchant_category":"y"}')
    ids = "0123456789abcdef" * 2
    one = good % ids
    texts = [one, f" {one}\n", one + ' {"b":1}', one + " junk {}", f"{one},{one}", one + "}", one + "],[1", one + ',"b":2',
             good % (ids + "\\n"), one.replace(":5,", ":NaN,"), "", "[" + one + "]"]
    rows = [(None, t.encode(), "t", 0, i, datetime(2025, 3, 3), 0) for i, t in enumerate(texts)]
    records = spark.createDataFrame(rows, SCHEMAS["txn_messages"])
    errors = {r.offset: r.error_type for r in ig.route_errors(records).select("offset", "error_type").collect()}
    assert errors == {0: None, 1: None, **{i: "JSONDecodeError" for i in (2, 3, 4, 5, 6, 7, 10)},
                      8: "ValidationError", 9: "ValidationError", 11: "ValidationError"}
