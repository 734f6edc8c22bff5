"""Cell cleaning: counts, weights, dates and the per-row value rule.

Workbook cells arrive as strings exactly as a spreadsheet reader returns them.
Each function here is a native Column expression (no Python UDF), guarded with
regular expressions and ``try_*`` casts so that ANSI mode never raises on junk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crimepanel.functions.text import normalize_key, normalize_key_py, strip_ws
from crimepanel.vocabulary import EXCEL_EPOCH, MONTH_NAMES

# An optionally signed run of decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A decimal number written with a dot, optionally with an exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain number without exponent: an Excel serial day count.
SERIAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DMY_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATETIME_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
# Serial of 9999-12-31; larger day counts are not dates.
_MAX_SERIAL = 2958465


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_counts(col: Column | str) -> Column:
    """Read a count cell as a whole number (bigint), or null.

    Integer text is taken as is; dot-decimal text (with optional exponent) is
    rounded half to even, so ``'2.5'`` is 2, ``'11.5'`` is 12 and ``'1.234'`` is 1.
    A comma decimal, blank text, ``'-'``, ``'s/d'``, NaN or infinity give null.
    """
    t = strip_ws(_c(col))
    as_double = t.try_cast("double")
    rounded = F.bround(as_double, 0)
    return (
        F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
        .when(t.rlike(DECIMAL_TEXT), rounded.try_cast("bigint"))
    )


def clean_weights(col: Column | str) -> Column:
    """Read a kilogram cell as a double, or null.

    Every comma becomes a dot, so ``'11,15'`` is 11.15; ``'1.234,5'`` holds two
    dots and is null.  No thousands separator is recognised.  NaN and infinities
    give null.
    """
    t = strip_ws(F.regexp_replace(_c(col), ",", "."))
    value = t.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(t.rlike(DECIMAL_TEXT) & finite, value)


def reference_month(col: Column | str) -> Column:
    """First day of the month a reference-date cell denotes, or null if unreadable.

    Accepts ``yyyy-m-d``, ``d/m/yyyy``, ``yyyy-m-dTh:m:s`` and plain numbers,
    which are Excel serial days after 1899-12-30 rounded half to even.
    Impossible calendar dates such as ``31/02/2017`` are null.
    """
    t = strip_ws(_c(col))
    serial = F.bround(t.try_cast("double"), 0)
    serial_ok = t.rlike(SERIAL_TEXT) & (serial >= 0) & (serial <= _MAX_SERIAL)
    day = (
        F.when(t.rlike(ISO_DATE_TEXT), F.try_to_date(t, "yyyy-M-d"))
        .when(t.rlike(DMY_DATE_TEXT), F.try_to_date(t, "d/M/yyyy"))
        .when(t.rlike(ISO_DATETIME_TEXT), F.try_to_date(t, "yyyy-M-d'T'H:m:s"))
        .when(serial_ok, F.date_add(F.lit(EXCEL_EPOCH).cast("date"), serial.cast("int")))
    )
    return F.trunc(day, "MM")


def _month_map() -> Column:
    pairs = []
    for i, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(normalize_key_py(name)), F.lit(i)]
    return F.create_map(*pairs)


def month_from_name(year: Column | str, month_name: Column | str) -> Column:
    """First day of a month given a year cell and a Portuguese month name.

    The name is folded, so ``'Março'``, ``'MARCO'`` and ``'marco'`` are March; the
    year is read like a count.  Null when either part cannot be read.
    """
    y = clean_counts(year)
    m = F.try_element_at(_month_map(), normalize_key(_c(month_name)))
    ok = y.between(1, 9999) & m.isNotNull()
    return F.when(ok, F.make_date(y.cast("int"), m, F.lit(1)))


def first_count(*cols: Column) -> Column:
    """First non-null, non-zero candidate; else 0 if any is 0; else null."""
    nonzero = [F.nullif(c, F.lit(0)) for c in cols]
    return F.coalesce(*nonzero, *cols)


def sex_sum(female: Column, male: Column, unspecified: Column) -> Column:
    """Sum of the non-null sex counts; null only when all three are null."""
    parts = [female, male, unspecified]
    any_present = female.isNotNull() | male.isNotNull() | unspecified.isNotNull()
    total = sum((F.coalesce(p, F.lit(0)) for p in parts), F.lit(0))
    return F.when(any_present, total)


def pick_value(measure: Column, victims: Column, total: Column, kg: Column, by_sex: Column) -> Column:
    """The single value of one workbook row from its already-cleaned cells.

    ``kg`` takes the weight; ``victims`` the first non-null non-zero of the victim
    count, total and sex sum; ``people`` the same with total first; any other
    measure takes total.  Returned as a double.
    """
    return (
        F.when(measure == "kg", kg)
        .when(measure == "victims", first_count(victims, total, by_sex).cast("double"))
        .when(measure == "people", first_count(total, victims, by_sex).cast("double"))
        .otherwise(total.cast("double"))
    )


def row_value(
    measure: Column,
    total_vitima: Column,
    total: Column,
    total_peso: Column,
    feminino: Column,
    masculino: Column,
    nao_informado: Column,
) -> Column:
    """The single value of one workbook row, chosen by its measure, from raw cells."""
    by_sex = sex_sum(clean_counts(feminino), clean_counts(masculino), clean_counts(nao_informado))
    return pick_value(measure, clean_counts(total_vitima), clean_counts(total), clean_weights(total_peso), by_sex)


# A trailing state suffix of a population place label: ' (PE)', ' - PE' or ' – PE'.
PLACE_SUFFIX = r" \([A-Za-z]{2}\)$| - [A-Za-z]{2}$| – [A-Za-z]{2}$"


def split_place_name(label: Column | str) -> Column:
    """Bare municipality name of a population label, suffix and edge spaces removed."""
    trimmed = strip_ws(_c(label))
    return strip_ws(F.regexp_replace(trimmed, PLACE_SUFFIX, ""))
