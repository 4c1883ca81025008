"""Display texts: date labels, product labels and formatted measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish weekday names, Monday first.
WEEKDAYS_ES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]

# Separator between code and name in product labels: two spaces, em dash, two spaces.
LABEL_SEPARATOR = "  —  "

# Name widths of the board and backlog labels.
BOARD_LABEL_WIDTH = 60
BACKLOG_LABEL_WIDTH = 55


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_iso(d) -> Column:
    return F.date_format(_col(d), "yyyy-MM-dd")


def date_dmy(d) -> Column:
    return F.date_format(_col(d), "dd/MM/yyyy")


def weekday_es(d) -> Column:
    """Spanish weekday name; ``weekday`` counts from Monday = 0."""
    names = F.array(*[F.lit(n) for n in WEEKDAYS_ES])
    return F.element_at(names, F.weekday(_col(d)) + 1)


def date_dmy_weekday(d) -> Column:
    """'dd/MM/yyyy (Weekday)', e.g. '01/01/2024 (Lunes)'."""
    return F.concat(date_dmy(d), F.lit(" ("), weekday_es(d), F.lit(")"))


def product_label(code, product, width) -> Column:
    """Code, separator and the name cut to ``width`` code points ('...' only when cut).

    A null name gives the code alone.
    """
    c, p = _col(code), _col(product)
    name = F.concat(F.substring(p, 1, width), F.when(F.length(p) > width, F.lit("...")).otherwise(F.lit("")))
    return F.when(p.isNull(), c).otherwise(F.concat(c, F.lit(LABEL_SEPARATOR), name))


def qty_text(x) -> Column:
    """Quantity rounded half-even to two places with grouped thousands: '1,234.50'."""
    return F.format_number(F.bround(_col(x).cast("double"), 2), 2)


def pct_text(x) -> Column:
    """Percent with one decimal and a percent sign: '200.0%'."""
    return F.format_string("%.1f%%", F.bround(_col(x).cast("double"), 1))


def sheet_timestamp(ts) -> Column:
    """ISO text 'YYYY-MM-DDTHH:MM:SS', plus '.ffffff' only when there are microseconds."""
    t = _col(ts)
    frac = F.date_format(t, "SSSSSS")
    return F.concat(F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss"),
                    F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")))


def signed_qty_text(x) -> Column:
    """Signed quantity with grouped thousands and two decimals: '+1,234.50', '-20.50'."""
    v = F.bround(_col(x).cast("double"), 2)
    return F.concat(F.when(v >= 0, F.lit("+")).otherwise(F.lit("")), F.format_number(v, 2))


def whole_pct_text(x) -> Column:
    """Percent without decimals: '67%'."""
    return F.format_string("%.0f%%", F.bround(_col(x).cast("double"), 0))


def batch_progress_text(pct, actual, plan) -> Column:
    """Chart label of a completion bar: '33.3%  (1/3 BATCH)'."""
    return F.concat(_col(pct).cast("string"), F.lit("%  ("), _col(actual).cast("string"), F.lit("/"),
                    _col(plan).cast("string"), F.lit(" BATCH)"))
