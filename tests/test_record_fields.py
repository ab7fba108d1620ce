"""Fields of raw JSON records: odd texts, mixed arrays and counts over sources."""

import datetime as dt

from podtrail.operators.record_fields import fields_of, payload_fields
from podtrail.schemas import POD_RECORDS_RAW

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_fields_at_any_depth():
    assert fields_of(' {"a": [1, "x", [true], {"b.c": null}], "": {"\\u0061": 1.5e3}} ') == {
        ("a", "array"), ("a[]", "number"), ("a[]", "string"), ("a[]", "array"), ("a[][]", "boolean"), ("a[]", "object"),
        ("a[].b.c", "null"), ("", "object"), (".a", "number"),
    }
    assert fields_of('{"a": 1, "a": {"b": 2}}') == {("a", "object"), ("a.b", "number")}
    assert fields_of('{"n": ' + "9" * 5000 + "}") == {("n", "number")}


def test_other_payloads_have_no_fields():
    for text in (None, "", " ", "{}", "[]", '[{"a": 1}]', '"a"', '{"a": 1', '{"a": 1} {}', '{"a": NaN}', "{'a': 1}", '{"a":' * 100_000):
        assert fields_of(text) == set()


def test_each_record_counts_once(spark):
    # Made-up records: the first lists a field twice, the second was landed twice.
    rows = [(1, 5, "x", '{"a": [1, 2]}'), (2, 3, "y", '{"a": []}'), (3, 9, "y", '{"a": []}'), (4, 0, "z", None), (5, 0, "z", '{"\\ud800": 1}')]
    raw = spark.createDataFrame([(i, T0 + dt.timedelta(seconds=s), source, text) for i, s, source, text in rows], POD_RECORDS_RAW)
    got = {(r["path"], r["type"]): (r["records"], r["sources"], (r["last_at"] - r["first_at"]).seconds) for r in payload_fields(raw.repartition(3)).collect()}
    assert got == {("a", "array"): (3, 2, 6), ("a[]", "number"): (1, 1, 0), ("?", "number"): (1, 1, 0)}
    assert payload_fields(raw.limit(0)).collect() == []
