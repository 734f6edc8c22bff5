"""DuckDB spellings of the column rules, for reference SQL used in tests.

Each function returns SQL text for one expression with the same meaning as the
Spark Column function of the same name, so that reference queries over the
landed tables can be written compactly and compared with the Spark jobs.
"""

from __future__ import annotations

# White space as matched by the folding: POSIX space plus no-break spaces.
_WS = "[[:space:]\u00a0\u2007\u202f\u3000]"
_DEC = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_SERIAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def fold(x: str) -> str:
    return f"trim(regexp_replace(strip_accents(lower({x})), '{_WS}+', ' ', 'g'))"


def counts(x: str) -> str:
    t = trim_ws(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS BIGINT) "
        f"WHEN regexp_full_match({t}, '{_DEC}') THEN try_cast(round_even(try_cast({t} AS DOUBLE), 0) AS BIGINT) END)"
    )


def weights(x: str) -> str:
    t = trim_ws(f"replace({x}, ',', '.')")
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_DEC}') AND isfinite(try_cast({t} AS DOUBLE)) "
        f"THEN try_cast({t} AS DOUBLE) END)"
    )


def month(x: str) -> str:
    t = trim_ws(x)
    serial = f"round_even(try_cast({t} AS DOUBLE), 0)"
    return (
        "CAST(date_trunc('month', CASE "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_strptime({t}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({t}, '%d/%m/%Y') "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%S') "
        f"WHEN regexp_full_match({t}, '{_SERIAL}') AND {serial} BETWEEN 0 AND 2958465 "
        f"THEN CAST(DATE '1899-12-30' + CAST({serial} AS INTEGER) AS TIMESTAMP) END) AS DATE)"
    )
