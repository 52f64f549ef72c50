"""Tests for schema drift detection against Python's JSON parser. All records, even malformed ones, are synthetic."""

import json
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.types import NumericType

from tests.support import at, data_folder, write_bronze_tables, sql_rows, values
from tillhouse.quality.jobs import detect_schema_drift
from tillhouse.sources import schemas

TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}

EDGE_CASE_PAYLOADS = [
    '{"a": ' * 300 + "1" + "}" * 300,
    '{"a": {"b": 1}, "a.b": 2, "a": {"b": 3, "c": {}}, "": {"": null}, "A ": [{"inside": 1}]}',
    r'{"quantity": 1, "tab\t \"1\": \\": "\"x\": 1", "🙂": true, "note": "\ud800 {"}',
    f'{{"long": {"9" * 2000}, "huge": -1.5e999, "text": "{"x" * 100_000}"}}',
    *(
        " \n{ } ",
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        "{} x",
        "{},{}",
        "{}]",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
    ),
    *(
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": -}',
        '{"a": 1 2}',
        '{"a": "\t"}',
        r'{"a": "\x"}',
        r'{"\u00g0": 1}',
        "{1: 2}",
    ),
]


def fields(record, prefix=""):
    for key, value in record.items():
        yield prefix + key, TYPES[type(value)]
        if isinstance(value, dict):
            yield from fields(value, f"{prefix}{key}.")


def brute_force(folder):
    messages = sql_rows(folder, "SELECT DISTINCT * FROM bus_messages")
    lines = sql_rows(folder, "FROM landed_lines WHERE ends_with(file_name, '.jsonl')")
    raw_records = [
        ("raw_transactions", row["source_system"], row["publish_time"], row["payload"])
        for row in messages
    ]
    raw_records += [
        ("raw_inventory", "landing", None, row["line_text"]) for row in lines
    ]
    counts, first_seen = Counter(), {}
    for table, source_system, publish_time, payload in raw_records:
        schema = schemas.SALE if table == "raw_transactions" else schemas.STOCK
        declared_types = {
            field.name: (
                "number" if isinstance(field.dataType, NumericType) else "string"
            )
            for field in schema
        }
        try:
            observed_fields = set(
                fields(json.loads(payload or "", parse_int=float, parse_constant=int))
            )
        except (ValueError, AttributeError):
            continue
        for path, json_type in observed_fields | {
            (path, "absent")
            for path in declared_types.keys() - dict(observed_fields).keys()
        }:
            status = (
                "missing"
                if json_type == "absent"
                else (
                    "ok"
                    if json_type in ("null", declared_types.get(path))
                    else "retyped"
                )
            )
            key = (
                table,
                source_system,
                path,
                json_type,
                status if path in declared_types else "new",
            )
            counts[key] += 1
            first_seen[key] = publish_time and min(
                publish_time, first_seen.get(key, publish_time)
            )
    return {(*key[:4], count, first_seen[key], key[4]) for key, count in counts.items()}


def write_payloads(folder, payloads):
    messages = [
        {
            "message_id": n,
            "publish_time": at("2026-01-09") - timedelta(hours=n),
            "payload": payload,
        }
        for n, payload in enumerate(payloads)
    ]
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text or ""}
        for name in ("a.jsonl", "b.csv")
        for line_no, text in enumerate(payloads)
    ]
    return write_bronze_tables(
        folder, bus_messages=messages + messages[:2], landed_lines=lines
    )


def test_distinguishes_absent_from_null_and_uses_last_duplicate_key(spark, tmp_path):
    payloads = [
        '{"quantity": null}',
        "{}",
        '{"quantity": 1, "quantity": "1"}',
        '{"quantity": 2}',
        '{"Quantity": 1}',
    ]
    drift_df = detect_schema_drift(spark, write_payloads(tmp_path, payloads))
    quantity_drift_df = drift_df.filter(
        "table_name = 'raw_transactions' AND lower(field_path) = 'quantity'"
    )
    assert values(
        quantity_drift_df, "field_path", "json_type", "records", "status"
    ) == [
        ("Quantity", "number", 1, "new"),
        ("quantity", "absent", 2, "missing"),
        ("quantity", "null", 1, "ok"),
        ("quantity", "number", 1, "ok"),
        ("quantity", "string", 1, "retyped"),
    ]


def test_edge_case_and_malformed_records_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    valid_json = (
        r'{"k1": "a\"1", "quantity": -10.5e+3, "n": {"x\\": [1, "2"], "y": 0}, "z": ""}'
    )
    positions = (rng.randrange(len(valid_json)) for _ in range(400))
    tokens = ['"', "\\", "0", ":", ",", "}", ""]
    fuzzed_payloads = [
        valid_json[:pos] + rng.choice(tokens) + valid_json[pos + rng.randrange(2) :]
        for pos in positions
    ]
    folder = write_payloads(tmp_path, EDGE_CASE_PAYLOADS + fuzzed_payloads)
    assert set(values(detect_schema_drift(spark, folder))) == brute_force(folder)


def test_unpaired_surrogate_in_key_becomes_replacement_character(spark, tmp_path):
    drift_df = detect_schema_drift(
        spark,
        write_payloads(tmp_path, [r'{"\ud800": 1, "a": {"\\ud800": 1, "\udc00b": 1}}']),
    )
    assert set(values(drift_df.filter("status = 'new'"), "field_path")) == {
        ("�",),
        ("a",),
        (r"a.\ud800",),
        ("a.�b",),
    }


@pytest.mark.parametrize("data", ["sample", "none"])
def test_full_tables_match_brute_force(spark, empty_bronze, data):
    folder = data_folder("sf0.01") if data == "sample" else empty_bronze
    assert set(values(detect_schema_drift(spark, folder))) == brute_force(folder)
