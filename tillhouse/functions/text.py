"""Text normalisation functions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tillhouse.functions.keys import all_present

# Characters with the Unicode White_Space property. Spark's built-in trim only strips ASCII spaces.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A word starts after whitespace or after ASCII punctuation other than the apostrophe.
WORD_START = r"(?<=[\p{IsWhite_Space}\p{Punct}&&[^']])"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Most values start and end with visible ASCII and skip the slow trim."""
    text = col(text) if isinstance(text, str) else text
    is_trimmed = _starts_with_visible_ascii(text) & _starts_with_visible_ascii(
        substring(text, -1, 1)
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def label(text: Column | str) -> Column:
    """Trim and lowercase text. Used for categories, channels and emails."""
    return lower(trimmed(text))


def code(text: Column | str) -> Column:
    """Trim and uppercase text. Used for country, region and currency codes."""
    return upper(trimmed(text))


def proper_name(text: Column | str) -> Column:
    """Trimmed and in title case: ``mary-jane o'NEIL`` becomes ``Mary-Jane O'neil``."""
    words = split(label(text), WORD_START)
    capitalised = transform(
        words, lambda word: concat(upper(left(word, lit(1))), substr(word, lit(2)))
    )
    return array_join(capitalised, "")


def is_non_empty(column: str) -> Column:
    """Check that a value is neither null nor empty. The result is never null."""
    return col(column).isNotNull() & (col(column) != "")


def is_blank(column: str) -> Column:
    """Check whether a value is empty or contains only whitespace."""
    return ~_starts_with_visible_ascii(col(column)) & (trimmed(column) == "")


def category_path(*levels: str) -> Column:
    """Concatenate hierarchy levels as ``a > b > c``, or return null if any level is null."""
    return when(all_present(*levels), concat_ws(" > ", *levels))


def _starts_with_visible_ascii(text: Column) -> Column:
    return text.between("!", "~")
