"""Cell cleaning and typing.

Sheet cells arrive as raw text. These expressions define, once for every job,
what counts as text, as a number and as a time:

* ``clean``: strip Unicode white space at both ends; the whole values
  ``''``, ``'nan'``, ``'None'`` and ``'nan.0'`` mean an empty cell.
* ``num``: a plain decimal number with an optional exponent, else missing.
  Decimal commas, ``NaN``, ``inf`` and suffixes such as ``1d`` are missing.
* ``parse_time``: ISO date, optionally with ``HH:mm`` or ``HH:mm:ss`` after a
  space or ``T``, naming a real calendar time; anything else is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crimpstat.profile import EMPTY_TOKENS

# Characters Python's str.isspace() treats as white space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_CLASS = "[" + WHITESPACE_CHARS + "]"

NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
TIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?"

READING_COLUMNS = ("h_pull", "h_micro", "h_visual")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def _nothing_to_strip(c: Column) -> Column:
    """Whether a cell begins and ends with a visible ASCII character, as nearly all do."""
    last = F.substring(c, -1, 1)
    return (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")


def clean(c) -> Column:
    """Stripped cell text, or null for an empty cell.

    Trimming a set of characters is slow, so cells with nothing to strip are taken as they are.
    """
    c = _col(c)
    s = strip_ws(c)
    return F.when(_nothing_to_strip(c), F.when(~c.isin(*EMPTY_TOKENS), c)).otherwise(F.when(~s.isin(*EMPTY_TOKENS), s))


def _read_as(c, pattern: str, kind: str) -> Column:
    """Cell text that matches ``pattern``, white space around it aside, cast to ``kind``, else null.

    One short expression: the code Spark generates for a row of such cells stays small enough to be compiled.
    """
    around = WHITESPACE_CLASS + "*"
    return F.regexp_extract(_col(c), rf"^{around}({pattern}){around}\z", 1).try_cast(kind)


def num(c) -> Column:
    """Cell read as a double when it is a plain decimal number, else null.

    Most cells hold digits alone, which are cast as they are; the rest is looked at more closely.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double")).otherwise(_read_as(c, NUMBER_PATTERN, "double"))


def parse_time(c) -> Column:
    """Cell read as a zone-less timestamp when it is an ISO date-time, else null."""
    return _read_as(c, TIME_PATTERN, "timestamp_ntz")


def reading_count(cols=READING_COLUMNS) -> Column:
    """Number of non-null readings among the given typed columns (0.0 counts)."""
    total = F.lit(0)
    for c in cols:
        total = total + F.when(_col(c).isNotNull(), 1).otherwise(0)
    return total.cast("int")


def readings_array(cols=READING_COLUMNS) -> Column:
    """Array of the non-null typed readings of a row."""
    return F.array_compact(F.array(*[_col(c) for c in cols]))
