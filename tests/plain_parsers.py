"""Pure-Python reference parsers used to verify the Spark parsers."""

import json
import re
from datetime import date, datetime, timezone
from decimal import Decimal

from tillhouse.functions.money import MONEY
from tillhouse.sources.schemas import COUNT, DATE, TEXT


class _Number(str):
    """The original text of a JSON number."""


def from_csv(line, schema):
    """Parse a CSV line into a record, or return None if it is invalid."""
    fields = _split_fields(line)
    if fields is None or len(fields) != len(schema):
        return None
    return _cast_to_schema(
        {name: field or None for name, field in zip(schema.names, fields)}, schema
    )


def from_json(line, schema):
    """Parse a JSON object into a record, or return None if it is invalid."""
    try:
        parsed = json.loads(
            line, parse_int=_Number, parse_float=_Number, parse_constant=int
        )
    except (TypeError, ValueError):
        return None
    return _cast_to_schema(parsed, schema) if isinstance(parsed, dict) else None


def _split_fields(line):
    fields = []
    for token in line.split(","):
        if fields and fields[-1].count('"') % 2:
            fields[-1] += "," + token
        else:
            fields.append(token)
    unquoted_fields = []
    for field in fields:
        if '"' in field:
            if (
                len(field) < 2
                or field[0] != '"'
                or field[-1] != '"'
                or '"' in field[1:-1].replace('""', "")
            ):
                return None
            field = field[1:-1].replace('""', '"')
        unquoted_fields.append(field)
    return unquoted_fields


def _cast_to_schema(record, schema):
    try:
        return {
            field.name: _value(record.get(field.name), field.dataType)
            for field in schema
        }
    except ValueError:
        return None


def _value(text, data_type):
    if text is None:
        return None
    if not isinstance(text, str) or (
        isinstance(text, _Number) and data_type not in (COUNT, MONEY)
    ):
        raise ValueError(text)
    if data_type == TEXT:
        return text
    if (
        data_type == COUNT
        and re.fullmatch("-?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    if (
        data_type == MONEY
        and re.fullmatch(r"-?[0-9]+(\.[0-9]{0,4})?", text)
        and abs(Decimal(text)) < 10**14
    ):
        return Decimal(text)
    if data_type == DATE and date.fromisoformat(text).isoformat() == text:
        return date.fromisoformat(text)
    if data_type not in (COUNT, MONEY, DATE):
        timestamp = datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
        if timestamp.isoformat() + "Z" == text:
            return timestamp.replace(tzinfo=timezone.utc)
    raise ValueError(text)
