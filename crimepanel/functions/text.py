"""Text folding used for every match between labels, names and arguments.

Spark has no Unicode normalization function, so accent stripping is a
``translate`` whose table is generated here from the Unicode database:
every Latin letter that decomposes to one base letter plus combining marks maps
to that base letter.  Free-standing combining marks are then removed with a
regular expression, and white space (including tabs and no-break spaces) is
collapsed.  All of it stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Latin-1 Supplement, Latin Extended-A/B and Latin Extended Additional.
_FOLDED_RANGES = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]


def _accent_table() -> tuple[str, str]:
    src, dst = [], []
    for lo, hi in _FOLDED_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if ch == ch.lower() and base != ch and len(base) == 1:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()

# Java regular expressions; (?U) makes \s cover every Unicode white space.
_WS_RUN = r"(?U)\s+"
_MARKS = r"\p{M}+"
#: Every character that Unicode counts as white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; keep the inside as is.

    Every cell of a workbook passes here.  Trimming takes far less generated code than a
    regular expression: Java doesn't compile methods above 8,000 bytes, and interprets them.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def normalize_key(col: Column | str) -> Column:
    """Fold text to its match key.

    Lower case, accents and other combining marks removed, every run of white
    space replaced by one space, edges trimmed.  ``'  LESÃO  corporal '`` gives
    ``'lesao corporal'``.  Null stays null.  Idempotent.
    """
    c = F.col(col) if isinstance(col, str) else col
    lowered = F.lower(c)
    unaccented = F.translate(lowered, ACCENTED, UNACCENTED)
    unmarked = F.regexp_replace(unaccented, _MARKS, "")
    collapsed = F.regexp_replace(unmarked, _WS_RUN, " ")
    return F.trim(collapsed)


def normalize_key_py(text: str | None) -> str | None:
    """The same folding for plain Python strings (used for argument validation)."""
    if text is None:
        return None
    s = text.lower()
    s = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    return " ".join(s.split())


def place_key(df: DataFrame) -> Column:
    """The folded municipality of ``df``: as stored with it in ``name_key``, or worked out where it isn't."""
    return F.col("name_key") if "name_key" in df.columns else normalize_key("municipality")
