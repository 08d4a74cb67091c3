"""Column expressions that turn raw survey cells into typed values.

Every function maps ``Column -> Column`` and stays inside Spark's generated
code: no Python runs per row.  Raw cells arrive as text exactly as written in
the CSV, NULL for a missing cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that CSV readers conventionally treat as missing (pandas' default
# NA tokens); a cell equal to one of these, after trimming, is NULL.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Characters Python's str.strip() removes: ASCII and Unicode white space,
# including tabs, the ASCII separator controls and no-break spaces.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Only ASCII white space, as C-level number parsers skip it.
_ASCII_WS = r"[ \t\n\r\f\x0b]"

_INT_RX = r"^-?[0-9]+$"
_DECIMAL_RX = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_LENIENT_RX = rf"^{_ASCII_WS}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_ASCII_WS}*$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space, Unicode included (tabs, no-break spaces)."""
    return F.btrim(col_(c), F.lit(WHITESPACE_CHARS))


def null_if_token(c) -> Column:
    """NULL for blank cells and conventional missing-value tokens; other text unchanged."""
    c = col_(c)
    s = strip(c)
    return F.when(c.isNull() | s.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def blank_to_null(c) -> Column:
    """Text cell as written, NULL when missing, blank or a missing-value token."""
    return null_if_token(c)


def trimmed_text(c) -> Column:
    """Trimmed text, NULL when missing, blank or a missing-value token."""
    return strip(null_if_token(c))


def integer_text(c) -> Column:
    """Trimmed digits with an optional minus sign, else NULL (so ``+5``, ``--5``, ``5.0`` are NULL)."""
    s = strip(col_(c))
    return F.when(s.rlike(_INT_RX), s)


def parse_integer(c, type_: str = "int") -> Column:
    """Strict integer: digits with an optional '-' after trimming, NULL otherwise or on overflow."""
    return integer_text(c).try_cast(type_)


def integer_overflows(c, type_: str = "int") -> Column:
    """True when the cell is a well-formed integer that does not fit ``type_``."""
    s = integer_text(c)
    return F.coalesce(s.isNotNull() & s.try_cast(type_).isNull(), F.lit(False))


def digit_count(c) -> Column:
    """Number of digits of a well-formed integer cell, NULL otherwise."""
    return F.length(F.regexp_replace(integer_text(c), "-", ""))


def parse_id(c) -> Column:
    """Long identifier as decimal(38,0); NULL when malformed or longer than 38 digits."""
    s = integer_text(c)
    return F.when(digit_count(c) <= 38, s.try_cast("decimal(38,0)"))


def parse_decimal(c) -> Column:
    """Decimal with a comma or dot: spaces removed, ',' read as '.', non-finite values NULL.

    ``12,5`` is 12.5 and ``1 234,5`` is 1234.5, while ``1.234,56``, ``nan``
    and ``1d`` are NULL.
    """
    s = strip(F.translate(F.regexp_replace(col_(c), " ", ""), ",", "."))
    v = F.when(s.rlike(_DECIMAL_RX), s.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def lenient_number(c) -> Column:
    """Signed number with optional fraction and exponent, surrounding ASCII spaces allowed; else NULL."""
    c = col_(c)
    s = F.regexp_replace(c, rf"^{_ASCII_WS}+|{_ASCII_WS}+$", "")
    v = F.when(c.rlike(_LENIENT_RX), s.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_weight(c) -> Column:
    """Expansion weight read leniently: ',' as '.', then the first run of digits and dots.

    Signs and other text are dropped, so ``-5`` gives 5; a run that is not a
    number (``1.2.3``, ``.``) gives NULL.
    """
    run = F.regexp_extract(F.translate(col_(c), ",", "."), r"([0-9.]+)", 1)
    v = F.when(run.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), run.try_cast("double"))
    return F.when(~F.isnan(v), v)


def clean_income(c) -> Column:
    """Income kept only when strictly between 0 and 999999 (the not-reported code)."""
    c = col_(c)
    return F.when((c > 0) & (c < 999999), c)


def pad_geo_code(c) -> Column:
    """Trimmed code left-padded with zeros to six characters, never truncated; NULL when missing."""
    s = trimmed_text(c)
    return F.when(F.length(s) < 6, F.lpad(s, 6, "0")).otherwise(s)


def pad_code2(c) -> Column:
    """Dictionary code trimmed and left-padded with zeros to two characters, never truncated."""
    s = strip(col_(c))
    return F.when(F.length(s) < 2, F.lpad(s, 2, "0")).otherwise(s)


def slugify(c) -> Column:
    """Runs of characters other than Unicode letters, digits and '_' become '_', ends stripped of '_'."""
    return F.regexp_replace(F.regexp_replace(col_(c), r"(?U)\W+", "_"), r"^_+|_+$", "")


def is_six_digits(c) -> Column:
    return F.coalesce(col_(c).rlike(r"^[0-9]{6}$"), F.lit(False))


# Spanish month names, January to December.
MONTH_NAMES = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)


def month_name(month) -> Column:
    """Spanish month name of a month number 1-12, NULL otherwise."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    m = col_(month)
    return F.when(m.between(1, 12), F.element_at(names, m.cast("int")))


def file_stem(name) -> Column:
    """File name without its last extension."""
    n = col_(name)
    return F.regexp_replace(n, r"\.[^./]*$", "")


def period_token(name) -> tuple[Column, Column]:
    """Year and month from the first ``YYYY[sep]MM`` token of a file stem (ASCII digits).

    Returns (year, month) as integers, NULL when the stem holds no token.
    """
    stem = file_stem(name)
    rx = r"([0-9]{4})[^0-9]?([0-9]{2})"
    y = F.nullif(F.regexp_extract(stem, rx, 1), F.lit(""))
    m = F.nullif(F.regexp_extract(stem, rx, 2), F.lit(""))
    return y.cast("int"), m.cast("int")
