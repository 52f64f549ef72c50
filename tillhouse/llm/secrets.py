"""Finding credentials in text by pattern and by entropy, in SQL functions alone and without a shuffle.

Three patterns find the usual forms. Beyond them, every long run of key characters is a candidate. A
window slides over it while the character counts and their Shannon entropy are updated for the one
character that enters and the one that leaves. The candidate is a secret if some window is as random
as keys of its character class are. What the allow-list knows as harmless is cut out of it first.
"""

import math
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    char,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    overlay,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.tasks import let

# In the order in which spans with the same start are listed.
SECRET_KINDS = ("assign", "access", "hex", "entropy")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_KEY_PATTERN = "(?<![0-9a-f])[0-9a-f]{32,}"
_KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_-"


class CharacterClass(NamedTuple):
    """Candidates that match ``pattern`` are secrets from ``bits`` of entropy per character in a window."""

    pattern: str
    bits: float


# The first class that matches decides. Random windows of 20 have about 3.3, 3.8 and 4.0 bits. Each class
# asks for a mix of characters, since words and numbers alone are never keys.
CHARACTER_CLASSES = (
    CharacterClass(r"^(?=.*\d)(?=.*[a-fA-F])[0-9a-fA-F]+$", 3.0),
    CharacterClass(r"^(?=.*\d[a-zA-Z]+\d)(?:[a-z0-9_-]+|[A-Z0-9_-]+)$", 3.7),
    CharacterClass(
        r"^(?=.*[a-z])(?=.*[A-Z])(?=.*\d[a-zA-Z]|(?:.*?[a-z][A-Z]{2}){2})", 3.85
    ),
)

# Harmless strings that look random: UUIDs, placeholders, runs of the alphabet, checksums and file paths.
ALLOW_LIST = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(?i)example|sample|placeholder|changeme|dummy|your[_-]",
    r"(?i)abcdefgh|01234567|12345678|qwertyui",
    r"^sha(1|256|384|512)-.*",
    r"(^|/)([a-z_-]{3,}+/){2,}+",
)

_SPANS_TYPE = "array<struct<start: int, rank: int, end: int>>"


def find_secrets(
    rows: DataFrame,
    window: int = 20,
    allow_list: Sequence[str] = ALLOW_LIST,
    with_names: bool = False,
) -> DataFrame:
    """Add the ``secrets`` of each ``text``: a list of ``kind``, ``start`` and ``end``, by start and kind.

    Offsets count code points from zero, and the end is exclusive. The kinds are ``assign`` for a value
    of eight or more characters given to a name like password or token, ``access`` for an access key
    id, ``hex`` for 32 or more hex digits, and ``entropy``. The allow-list suppresses only the last kind,
    which also leaves out spans that a pattern has found already. An ``assign`` span is the value alone,
    which is what a mask should cover, or ``with_names`` the whole match from the name on.

    Null and empty texts have no secrets. Each row is scanned whole and on its own, and keeps its other
    columns, except one that is itself called ``secrets``.
    """
    if not 2 <= window <= 127:
        raise ValueError("the window must have 2 to 127 characters")
    text = coalesce(col("text").cast("string"), lit(""))
    characters = "[A-Za-z0-9+/_-]"
    candidate = f"(?<!{characters}){characters}{{{window},}}"

    def value(match: Column) -> Column:
        return regexp_extract(match, _ASSIGNMENT_PATTERN, 2)

    def long_value(match: Column) -> Column:
        return when(F.length(value(match)) >= _MIN_VALUE_LENGTH, F.length(value(match)))

    def long_assignment(match: Column) -> Column:
        return when(isnotnull(long_value(match)), F.length(match))

    def random_run(match: Column) -> Column:
        return when(_has_high_entropy(match, window, allow_list), F.length(match))

    def all_kinds(known: Column) -> Column:
        added = _find_secret_spans(text, "entropy", candidate, random_run)
        taken = concat(known, values) if with_names else known
        new = array_except(transform(added, _pack_span), transform(taken, _pack_span))
        return concat(
            known,
            transform(
                new,
                lambda span: _make_span("entropy", shiftright(span, 32), span % 2**32),
            ),
        )

    values = _find_secret_spans(text, "assign", _ASSIGNMENT_PATTERN, long_value)
    by_pattern = concat(
        (
            _find_secret_spans(text, "assign", _ASSIGNMENT_PATTERN, long_assignment)
            if with_names
            else values
        ),
        _find_secret_spans(text, "access", _ACCESS_KEY_PATTERN, F.length),
        _find_secret_spans(text, "hex", _HEX_KEY_PATTERN, F.length),
    )
    return rows.withColumn(
        "secrets", transform(sort_array(let(by_pattern, all_kinds)), _resolve_span_kind)
    )


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """The text with one mask in place of each group of overlapping secrets. A null text stays null."""

    def masked(characters: Column, covered: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            kept = transform(sequence(start, end - 1), lambda at: characters[at])
            return when(end > start, array_join(kept, "")).otherwise("")

        def part(span: Column, index: Column) -> Column:
            before = when(index > 0, covered[index - 1]).otherwise(0)
            is_new = (index == 0) | (span["start"] >= before)
            return when(is_new, concat(between(before, span["start"]), lit(mask)))

        tail = between(element_at(covered, -1), size(characters))
        return concat(array_join(transform(secrets, part), ""), tail)

    ends = _prefix_scan(transform(secrets, lambda span: span["end"]), greatest)
    changed = let(
        split(text, ""),
        lambda characters: let(ends, lambda covered: masked(characters, covered)),
    )
    return when(size(secrets) > 0, changed).otherwise(text)


def max_window_entropy(candidate: Column, window: int) -> Column:
    """The greatest entropy, in bits per character, of any window of a candidate that fills one.

    The state holds one count per key character, as the characters of a string, and the sum of
    ``c * log2(c)`` over the counts. The entropy of a window is ``log2(window) - sum / window``.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 2)]
    gains = lit([after - before for before, after in zip(terms, terms[1:])])

    def changed(state: Column, slot: Column, step: int) -> Column:
        count = F.ascii(substring(state["counts"], slot, 1))
        counts = overlay(state["counts"], char(count + step), slot)
        total = state["total"] + (gains[count] if step > 0 else -gains[count - 1])
        return struct(
            counts.alias("counts"), total.alias("total"), state["least"].alias("least")
        )

    def slide(slots: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            left = when(at >= window, changed(state, slots[at - window], -1)).otherwise(
                state
            )
            entered = let(left, lambda state: changed(state, slots[at], 1))
            return let(
                entered,
                lambda s: when(at < window - 1, s).otherwise(_update_minimum(s)),
            )

        counts = lit("\0" * len(_KEY_CHARACTERS)).alias("counts")
        empty = struct(counts, lit(0.0).alias("total"), lit(math.inf).alias("least"))
        return aggregate(sequence(lit(0), size(slots) - 1), empty, step)["least"]

    slots = transform(
        split(candidate, ""),
        lambda character: position(character, lit(_KEY_CHARACTERS)),
    )
    return math.log2(window) - let(slots, slide) / window


def _update_minimum(state: Column) -> Column:
    least = F.least(state["least"], state["total"])
    return struct(
        state["counts"].alias("counts"),
        state["total"].alias("total"),
        least.alias("least"),
    )


def _has_high_entropy(
    candidate: Column, window: int, allow_list: Sequence[str]
) -> Column:
    # The limits hold for windows of 20, and follow the greatest possible entropy for shorter ones.
    scale = min(1.0, math.log2(window) / math.log2(20))

    def is_random(part: Column) -> Column:
        classed = coalesce(
            *(when(part.rlike(kind.pattern), kind.bits) for kind in CHARACTER_CLASSES)
        )
        limit = when(F.length(part) >= window, classed * scale)
        return let(
            limit,
            lambda bits: bits.isNotNull() & (max_window_entropy(part, window) >= bits),
        )

    return exists(
        split(
            candidate, "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        ),
        is_random,
    )


def _find_secret_spans(
    text: Column, kind: str, pattern: str, secret_length: Callable[[Column], Column]
) -> Column:
    """The secrets at the ends of the matches of a pattern. ``secret_length`` is null for a match without one.

    No function gives the positions of all matches, so they are summed from the matches and the gaps.
    """

    def located(matches: Column, lengths: Column) -> Column:
        steps = zip_with(
            matches,
            split(text, pattern),
            lambda match, gap: F.length(gap) + F.length(match),
        )
        ends = _prefix_scan(steps, lambda earlier, later: earlier + later)
        spans = zip_with(
            lengths, ends, lambda length, end: _make_span(kind, end - length, end)
        )
        found = F.filter(spans, lambda span: span["start"].isNotNull())
        return when(exists(lengths, isnotnull), found).otherwise(
            array().cast(_SPANS_TYPE)
        )

    def judged(matches: Column) -> Column:
        return let(
            transform(matches, lambda match: secret_length(match)),
            lambda lengths: located(matches, lengths),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), judged)


def _make_span(kind: str, start: Column, end: Column) -> Column:
    rank = lit(SECRET_KINDS.index(kind))
    return struct(
        start.cast("int").alias("start"),
        rank.alias("rank"),
        end.cast("int").alias("end"),
    )


def _resolve_span_kind(span: Column) -> Column:
    kind = lit(list(SECRET_KINDS))[span["rank"]]
    return struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    )


def _pack_span(span: Column) -> Column:
    return shiftleft(span["start"].cast("long"), 32) + span["end"]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running totals of a list, by doubling: appending to a list would be quadratic in its length."""

    def doubled(totals: Column, step: Column) -> Column:
        reach = F.pow(2, step).cast("int")
        return transform(
            totals,
            lambda own, at: when(
                at >= reach, combine(totals[at - reach], own)
            ).otherwise(own),
        )

    def totals(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(values) + 1))), values, doubled
        )

    return let(values, totals)
