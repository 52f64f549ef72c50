"""Tests for the strict CSV and JSON parsers. All input lines are synthetic, and most are deliberately malformed."""

import random
from decimal import Decimal

import pytest

from tests import plain_parsers
from tests.support import records
from tillhouse.sources import schemas
from tillhouse.sources.records import RECORD, parse_csv, parse_json

CSV_LINE = 'T1,2024-02-29,2024-02-29T23:59:59Z,S1,"C,""1""",P1,-2,"1.5",,"",12.3456, Card ,é,USD'
JSON_LINE = (
    '{"transaction_id":"T\\"1\\u00e9","transaction_date":"2024-02-29","extra":{"quantity":[1.5e3,"x"]},'
    '"transaction_timestamp":"2024-02-29T23:59:59Z",'
    '"store_id":"","quantity":"12", "total_amount": -10.25,"channel":null}'
)


def parse_lines(spark, parser, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "number int, line string")
    return [
        row[RECORD]
        for row in records(parser(df, "line", schemas.SALE).orderBy("number"))
    ]


def generate_mutations(line, count):
    rng = random.Random(1)
    for _ in range(count):
        chars = list(line)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.choice([0, 1, 1, 3])] = rng.choice(
                ["", *'"",,0139.-e:{}[]\\ x\t٣']
            )
        yield "".join(chars)


@pytest.mark.parametrize(
    "parser, plain, line",
    [
        (parse_csv, plain_parsers.from_csv, CSV_LINE),
        (parse_json, plain_parsers.from_json, JSON_LINE),
    ],
)
def test_parser_matches_python_reference_on_fuzzed_lines(spark, parser, plain, line):
    lines = [
        line,
        *(line[:end] for end in range(len(line))),
        *generate_mutations(line, 4000),
    ]
    expected_records = [plain(text, schemas.SALE) for text in lines]
    assert 200 < sum(record is not None for record in expected_records) < 3500
    for text, actual, expected in zip(
        lines, parse_lines(spark, parser, lines), expected_records
    ):
        assert actual == expected, text


def test_json_requires_single_complete_object_matching_schema(spark):
    invalid_lines = [
        None,
        "null",
        "[{}]",
        "{} {}",
        "{},{}",
        '{},{"end":true}',
        '{}],"items":[{}',
        "{'store_id':'S1'}",
        '{"store_id":7}',
        '{"quantity":1.0}',
        '{"quantity":true}',
        '{"quantity":""}',
        '{"quantity":9223372036854775808}',
        '{"unit_price":1e3}',
        '{"unit_price":1.00000}',
        '{"unit_price":100000000000000}',
        '{"transaction_date":"2025-02-29"}',
        '{"transaction_timestamp":"2025-01-01T24:00:00Z"}',
        "{1:2}",
    ]
    assert parse_lines(spark, parse_json, invalid_lines) == [None] * len(invalid_lines)


def test_json_preserves_decimal_precision_and_parses_long_payloads(spark):
    note = 'a \\"long\\" note ' * 50_000
    (record,) = parse_lines(
        spark, parse_json, [f'{{"note":"{note}","unit_price":99999999999999.9999}}']
    )
    assert record["unit_price"] == Decimal("99999999999999.9999")


def test_csv_parses_long_quoted_fields_without_truncation(spark):
    (record,) = parse_lines(spark, parse_csv, ['"' + 'a,""' * 100_000 + '"' + "," * 13])
    assert record["transaction_id"] == 'a,"' * 100_000
