"""Cleaning of raw workbook and sheet cells.

Workbook cells arrive as raw text.  A handful of tokens stand for an empty
cell; everything else is kept exactly as written (no trimming, no case
folding), because product codes with a trailing space or without their
leading zeros are different codes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from prodtrack.schemas import QTY

# Cell texts that a spreadsheet reader treats as an empty cell.
BLANK_TOKENS = ["", "NA", "N/A", "null", "NaN"]

# A plain decimal number: optional sign, digits, optional point and digits.
QTY_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# An ISO date, optionally followed by a time of day that is dropped.
DUE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# Record keys of the production sheet: 'YYYY-MM-DD||code'.
KEY_SEPARATOR = "||"
KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\|\|"

# Daily workbook names: eight characters followed by this suffix.
WORKBOOK_SUFFIX = ".xlsx"
STEM_LENGTH = 8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """The cell value, or null when it is one of the blank-cell tokens."""
    c = _col(c)
    return F.when(c.isin(BLANK_TOKENS), F.lit(None).cast("string")).otherwise(c)


def file_name(path) -> Column:
    """Text after the last '/' of a path (the whole path if it has none)."""
    return F.substring_index(_col(path), "/", -1)


def folder_of(path) -> Column:
    """Text before the last '/' of a path; null when the path has no '/'."""
    p = _col(path)
    return F.when(F.instr(p, "/") > 0, F.regexp_extract(p, r"^(.*)/", 1))


def is_daily_workbook(path) -> Column:
    """True when the file name is exactly eight characters plus '.xlsx'."""
    name = file_name(path)
    return (F.length(name) == STEM_LENGTH + len(WORKBOOK_SUFFIX)) & name.endswith(WORKBOOK_SUFFIX)


def workbook_stem(path) -> Column:
    """The eight characters before '.xlsx' of a daily workbook name."""
    return F.substring(file_name(path), 1, STEM_LENGTH)


def parse_qty_raw(c) -> Column:
    """Planned quantity text as decimal(18,4); anything not a plain number is 0."""
    c = _col(c)
    parsed = F.when(c.rlike(QTY_PATTERN), c.try_cast(QTY))
    return F.coalesce(parsed, F.lit(0).cast(QTY))


def parse_due_raw(c) -> Column:
    """Due date text as a date when it is ISO (time dropped) and a real date, else null."""
    c = _col(c)
    return F.when(c.rlike(DUE_PATTERN), F.substring(c, 1, 10).try_cast("date"))


def stem_date(stem) -> Column:
    """A workbook stem read as yyyyMMdd, or null when it is not a real date."""
    s = _col(stem)
    iso = F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))
    return F.when(s.rlike(r"^[0-9]{8}$"), iso.try_cast("date"))


def record_key(due_date, code) -> Column:
    """'YYYY-MM-DD||code'; null when either part is null (concat, not concat_ws)."""
    return F.concat(F.date_format(_col(due_date), "yyyy-MM-dd"), F.lit(KEY_SEPARATOR), _col(code))


def _well_formed_key(key) -> Column:
    k = _col(key)
    return k.rlike(KEY_PATTERN) & (F.length(k) > 12)


def key_date(key) -> Column:
    """Due date of a well-formed record key with a real date, else null."""
    k = _col(key)
    return F.when(_well_formed_key(k), F.substring(k, 1, 10).try_cast("date"))


def key_code(key) -> Column:
    """Product code of a well-formed record key with a real date, else null."""
    k = _col(key)
    return F.when(key_date(k).isNotNull(), k.substr(F.lit(13), F.length(k)))
