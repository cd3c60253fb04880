"""Parsing of delivered text cells: missing tokens, numbers, percentages, months, codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditmart.schema import (
    EMP_LENGTH_YEARS,
    FIRST_VALID_MONTH,
    LAST_VALID_MONTH,
    MISSING_TOKENS,
    MONTH_ABBREVIATIONS,
    WHITESPACE,
)

# A plain decimal number: optional sign, digits with an optional point, optional exponent,
# and nothing else (no padding, thousands separators, suffixes, "nan" or "inf").
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A run of one or more whitespace characters (the same set that stripping removes).
WHITESPACE_RUN = "[" + "".join(f"\\x{{{ord(ch):04x}}}" for ch in WHITESPACE) + "]+"

# A month cell after stripping: three letters, a hyphen and a four-digit year.
MONTH_CELL = r"^([A-Za-z]{3})-([0-9]{4})\z"


def sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly (backslashes and quotes escaped,
    control and non-ASCII characters as unicode escapes)."""
    out = []
    for ch in text:
        if ch in "\\'":
            out.append("\\" + ch)
        elif ord(ch) < 32 or ord(ch) > 126:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


# SQL text of the wide per-column expressions. Wide projections build them as SQL so
# each column costs one call into the JVM rather than one per literal.

def missing_to_null_sql(name: str) -> str:
    c = quoted(name)
    return f"CASE WHEN {c} IN ({', '.join(sql_literal(t) for t in MISSING_TOKENS)}) THEN NULL ELSE {c} END"


def plain_decimal_float_sql(expr: str) -> str:
    return f"CAST(CASE WHEN {expr} RLIKE {sql_literal(PLAIN_DECIMAL)} THEN try_cast({expr} AS DOUBLE) END AS FLOAT)"


def strip_text_sql(expr: str) -> str:
    # A text sorts between '!' and DEL if it starts with a printable ASCII character.
    plain = f"{expr} >= '!' AND {expr} < '\\u007f' AND substring({expr}, -1, 1) BETWEEN '!' AND '~'"
    return f"CASE WHEN {plain} THEN {expr} ELSE btrim({expr}, {sql_literal(WHITESPACE)}) END"


def percent_text_sql(name: str) -> str:
    return strip_text_sql(f"replace({quoted(name)}, '%', '')")


def month_index_sql(name: str) -> str:
    c = quoted(name)

    def number(spelling, text: str) -> str:
        months = ", ".join(f"{sql_literal(spelling(m))}, {i + 1}" for i, m in enumerate(MONTH_ABBREVIATIONS))
        return f"try_element_at(map({months}), {text})"

    # Changing the case takes longer than the rest, so only unusual spellings go through it.
    month = f"coalesce({number(str.title, f'substring({c}, 1, 3)')}, {number(str.lower, f'lower(substring({c}, 1, 3))')})"
    return f"CASE WHEN {c} RLIKE {sql_literal(MONTH_CELL)} THEN try_cast(substring({c}, 5, 4) AS INT) * 12 + {month} - 1 END"


def missing_to_null(c: Column) -> Column:
    """Null for a cell that is exactly one of the missing tokens; the cell otherwise."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def plain_decimal_float(c: Column) -> Column:
    """The text read as a plain decimal number, narrowed to single precision; else null.

    The value is parsed at double precision first and then narrowed, as a CSV reader
    that infers float64 and a later downcast would do.
    """
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double")).cast("float")


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; blank text becomes empty, not null.

    Most cells need no stripping, so the set-based trim only runs unless the first and last
    characters are printable ASCII; pass a column reference, as the cell is read several times.
    """
    plain = (c >= "!") & (c < "\x7f") & F.substring(c, -1, 1).between("!", "~")
    return F.when(plain, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def percent_text(c: Column) -> Column:
    """A percentage cell with every ``%`` removed and whitespace stripped."""
    return strip_text(F.replace(c.cast("string"), F.lit("%"), F.lit("")))


def percent_value(c: Column) -> Column:
    """A percentage cell such as ``13.99%`` as the float 13.99: every ``%`` removed, then
    the stripped text parsed as a plain decimal number; anything else is null."""
    return plain_decimal_float(percent_text(c))


def _month_numbers() -> Column:
    return F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS) for x in (F.lit(m), F.lit(i + 1))])


def month_index(c: Column) -> Column:
    """Months since year 0 (``year * 12 + month - 1``) of a stripped ``Mon-YYYY`` cell, month
    in any case; null for any other text. Takes a column reference: the cell is matched once
    and then read at fixed positions."""
    month = F.try_element_at(_month_numbers(), F.lower(F.substring(c, 1, 3)))
    year = F.substring(c, 5, 4).try_cast("int")
    return F.when(c.rlike(MONTH_CELL), year * F.lit(12) + month - F.lit(1))


# Month indexes of the first and last month a nanosecond timestamp can hold.
_FIRST_MONTH_INDEX = int(FIRST_VALID_MONTH[:4]) * 12 + int(FIRST_VALID_MONTH[5:7]) - 1
_LAST_MONTH_INDEX = int(LAST_VALID_MONTH[:4]) * 12 + int(LAST_VALID_MONTH[5:7]) - 1


def month_from_index(idx: Column) -> Column:
    """First day of the month with index ``idx`` (see :func:`month_index`); null outside the
    range a nanosecond timestamp can hold. Takes a column reference."""
    ok = idx.between(_FIRST_MONTH_INDEX, _LAST_MONTH_INDEX)
    return F.when(ok, F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1)))


def month_start(c: Column) -> Column:
    """First day of the month named by a stripped ``Mon-YYYY`` cell (month in any case).

    Anything else, or a month outside the range a nanosecond timestamp can hold, is null.
    For wide projections prefer :func:`month_index` and :func:`month_from_index` in two
    steps, so the cell is matched once.
    """
    return month_from_index(month_index(c))


def _emp_years() -> Column:
    return F.create_map(*[x for k, v in EMP_LENGTH_YEARS.items() for x in (F.lit(k), F.lit(v))])


def emp_length_years(c: Column) -> Column:
    """Years of employment encoded by an exact employment-length text; else null."""
    return F.try_element_at(_emp_years(), c).cast("byte")


def first_digit_run(c: Column) -> Column:
    """The first run of ASCII digits in the text as a short, so ``" 36 months"`` is 36."""
    return F.regexp_extract(c, r"([0-9]+)", 1).try_cast("short")
