"""Which fields raw JSON records hold, to notice when an exporter changes its layout."""

from __future__ import annotations

import json
from collections.abc import Iterator
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
_PARTS = pa.schema({"path": pa.string(), "type": pa.string(), "source": pa.string(), "records": pa.int64(), "first_us": pa.int64(), "last_us": pa.int64()})


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


# Numbers of any length are floats here, since only their type counts.
_DECODER = json.JSONDecoder(parse_int=float, parse_constant=_refuse)


def fields_of(payload: str | None) -> set[tuple[str, str]]:
    """(path, JSON type) of every member and element of a JSON object at any depth; none if the text is no JSON object.

    Member names are joined by ``.`` and each array entered adds ``[]``. Of a repeated name the last value counts.
    Objects nested deeper than Python's parser can follow (thousands of levels) count as no JSON.
    """
    try:
        # A JSON text may have white space around it, and nothing else.
        record = _DECODER.decode(payload or "")
    except (ValueError, RecursionError):
        return set()
    if not isinstance(record, dict):
        return set()
    found, open_values = set(), [("", record)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(path + name, v) for name, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        found.update((p, _TYPES[type(v)]) for p, v in inner)
        open_values.extend((p + "." if isinstance(v, dict) else p, v) for p, v in inner if isinstance(v, (dict, list)))
    return found


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of records as its distinct fields by source, so what moves on grows with the layouts and not with the records."""
    for batch in batches:
        seen: dict[tuple[str, str, str], list] = {}
        for payload, source, at in zip(*(batch.column(name).to_pylist() for name in ("payload", "source", "at"))):
            for path, kind in fields_of(payload):
                entry = seen.setdefault((path, kind, source), [0, inf, -inf])
                entry[0], entry[1], entry[2] = entry[0] + 1, min(entry[1], at), max(entry[2], at)
        # Half a surrogate pair can be escaped in JSON but not stored as text.
        rows = [(path.encode(errors="replace").decode(), kind, source, *entry) for (path, kind, source), entry in seen.items()]
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows) if rows else [()] * len(_PARTS), _PARTS)], schema=_PARTS)


def payload_fields(raw: DataFrame) -> DataFrame:
    """Per path and JSON type in the payloads of ``raw``: records and sources that have it, and when it was first and last received.

    Records whose payload is no JSON object count nowhere; a record counts once however often it holds a field.
    """
    records = raw.select("payload", "source", F.unix_micros("received_at").alias("at")).where(F.col("payload").isNotNull())
    parts = records.mapInArrow(_counted, "path string, type string, source string, records long, first_us long, last_us long")
    by_source = parts.groupBy("path", "type", "source").agg(F.sum("records").alias("records"), F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"))
    return by_source.groupBy("path", "type").agg(
        F.sum("records").alias("records"), F.count("source").alias("sources"),
        F.timestamp_micros(F.min("first_us")).alias("first_at"), F.timestamp_micros(F.max("last_us")).alias("last_at"),
    )
