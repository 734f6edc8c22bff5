"""Tolerant panel filters.

Each filter takes one value or a list; filters combine with AND.  Arguments are
looked up by their folded keys in the caller's vocabulary (states, catalog,
aliases, registry), so only what was asked for comes back.  The data itself is filtered lazily with
literal ``isin`` and date-range predicates that Parquet scans can push down.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimepanel.functions.text import normalize_key_py, place_key
from crimepanel.operators.harmonize import MUNICIPAL, global_label_lookup, state_lookup
from crimepanel.vocabulary import CATEGORIES, MUNICIPAL_FIRST_YEAR, MUNICIPAL_LAST_YEAR


def _as_list(value) -> list:
    if value is None:
        return []
    if isinstance(value, (str, bytes, int)) or not isinstance(value, Iterable):
        return [value]
    return list(value)


def resolve_years(years, first_year: int = MUNICIPAL_FIRST_YEAR, last_year: int = MUNICIPAL_LAST_YEAR) -> list[int]:
    """Flatten ints, lists and ranges into a sorted set of years; reject anything else."""
    out: set[int] = set()
    for item in _as_list(years):
        parts = list(item) if isinstance(item, range) else [item]
        for y in parts:
            if isinstance(y, bool) or not isinstance(y, int):
                raise ValueError(f"year must be an integer, got {y!r}")
            if not first_year <= y <= last_year:
                raise ValueError(f"year {y} is outside the series coverage {first_year}-{last_year}")
            out.add(y)
    if not out:
        raise ValueError("no year given")
    return sorted(out)


def _year_ranges(years: list[int]) -> list[tuple[int, int]]:
    ranges: list[tuple[int, int]] = []
    for y in years:
        if ranges and ranges[-1][1] == y - 1:
            ranges[-1] = (ranges[-1][0], y)
        else:
            ranges.append((y, y))
    return ranges


def dated_in_years(date_col: str, years: list[int]) -> F.Column:
    """Date-range predicate (pushable to the scan) for dates falling in the given years."""
    cond = F.lit(False)
    for lo, hi in _year_ranges(years):
        start, end = dt.date(lo, 1, 1), dt.date(hi + 1, 1, 1)
        cond = cond | ((F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end)))
    return cond


def filter_years(panel: DataFrame, years, first_year: int = MUNICIPAL_FIRST_YEAR,
                 last_year: int = MUNICIPAL_LAST_YEAR, file_year_col: str | None = "file_year") -> DataFrame:
    """Rows whose file year (when the panel has one) and date both fall in the requested years."""
    ys = resolve_years(years, first_year, last_year)
    cond = dated_in_years("date", ys)
    if file_year_col and file_year_col in panel.columns:
        cond = F.col(file_year_col).isin(ys) & cond
    return panel.where(cond)


def resolve_state_arguments(states, federal_units: DataFrame) -> list[str]:
    """Map abbreviations or full names, in any case or accent, to abbreviations."""
    items = _as_list(states)
    keys = [normalize_key_py(s) for s in items if isinstance(s, str)]
    lookup = {r["state_key"]: r["state"] for r in state_lookup(federal_units).where(F.col("state_key").isin(keys)).collect()}
    out = []
    for s in items:
        if not isinstance(s, str):
            raise ValueError(f"state must be text, got {s!r}")
        key = normalize_key_py(s)
        if key not in lookup:
            valid = ", ".join(sorted(r["abbreviation"] for r in federal_units.select("abbreviation").distinct().collect()))
            raise ValueError(f"unknown state {s!r}; valid abbreviations: {valid}")
        out.append(lookup[key])
    if not out:
        raise ValueError("no state given")
    return sorted(set(out))


def filter_states(panel: DataFrame, states, federal_units: DataFrame) -> DataFrame:
    return panel.where(F.col("state").isin(resolve_state_arguments(states, federal_units)))


def resolve_typology_arguments(typologies, catalog: DataFrame, aliases: DataFrame, series: str = MUNICIPAL) -> list[str]:
    """Map canonical names or year-free aliases (folded, exact) to canonical names."""
    items = _as_list(typologies)
    keys = [normalize_key_py(t) for t in items if isinstance(t, str)]
    known = global_label_lookup(catalog, aliases, series).where(F.col("label_key").isin(keys))
    lookup = {r["label_key"]: r["typology"] for r in known.collect()}
    out = []
    for t in items:
        if not isinstance(t, str):
            raise ValueError(f"typology must be text, got {t!r}")
        key = normalize_key_py(t)
        if key not in lookup:
            options = "; ".join(sorted(r["typology"] for r in catalog.where(F.col("series") == series)
                                       .select("typology").collect()))
            raise ValueError(f"unknown typology {t!r}; the {series} catalog lists: {options}")
        out.append(lookup[key])
    if not out:
        raise ValueError("no typology given")
    return sorted(set(out))


def filter_typologies(panel: DataFrame, typologies, catalog: DataFrame, aliases: DataFrame,
                      series: str = MUNICIPAL) -> DataFrame:
    return panel.where(F.col("typology").isin(resolve_typology_arguments(typologies, catalog, aliases, series)))


def resolve_category_arguments(categories) -> list[str]:
    out = []
    for c in _as_list(categories):
        if not isinstance(c, str) or c not in CATEGORIES:
            raise ValueError(f"unknown category {c!r}; valid categories: {', '.join(CATEGORIES)}")
        out.append(c)
    if not out:
        raise ValueError("no category given")
    return sorted(set(out))


def filter_categories(panel: DataFrame, categories) -> DataFrame:
    return panel.where(F.col("category").isin(resolve_category_arguments(categories)))


def _split_municipality_arguments(municipalities) -> tuple[list[str], list[int]]:
    items = _as_list(municipalities)
    names = [m for m in items if isinstance(m, str)]
    codes = [m for m in items if isinstance(m, int) and not isinstance(m, bool)]
    if len(names) + len(codes) != len(items):
        raise ValueError("municipalities must be names or integer codes")
    if names and codes:
        raise ValueError("give municipality names or codes, not both")
    if not items:
        raise ValueError("no municipality given")
    return names, codes


def filter_municipality_names(panel: DataFrame, names) -> DataFrame:
    """Rows whose folded municipality equals a folded name; unknown names simply match nothing."""
    ns, codes = _split_municipality_arguments(names)
    if codes:
        raise ValueError("expected municipality names")
    keys = sorted({normalize_key_py(n) for n in ns})
    return panel.where(place_key(panel).isin(keys))


def filter_municipality_codes(panel: DataFrame, codes, registry: DataFrame) -> DataFrame:
    """Rows of the places given by seven-digit codes, matched on folded name and state.

    Each code must be in the registry; a same-named place in another state is not matched.
    """
    ns, cs = _split_municipality_arguments(codes)
    if ns:
        raise ValueError("expected municipality codes")
    wanted = sorted(set(cs))
    places = registry.where(F.col("code").isin(wanted)).select("name_key", "state", "code")
    found = {r["code"] for r in places.select("code").distinct().collect()}
    missing = [c for c in wanted if c not in found]
    if missing:
        raise ValueError(f"unknown municipality codes: {missing}")
    keyed = panel.withColumn("__name_key", place_key(panel))
    pairs = F.broadcast(places.select(F.col("name_key").alias("__name_key"), F.col("state").alias("__state")))
    return keyed.join(
        pairs, (keyed["__name_key"] == pairs["__name_key"]) & (keyed["state"] == pairs["__state"]), "left_semi"
    ).drop("__name_key")
