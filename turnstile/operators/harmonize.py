"""Choosing the roster table of a page and mapping drifting headers to fixed fields.

Headers stay data (an array per table) instead of becoming column names, so
one projection serves every team's layout: ``Ht.``, ``HT`` and ``Height``
never turn into three plans or collide as column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header texts that mark a table as a roster (exact, case-sensitive).
ROSTER_MARKERS = ["Ht.", "Ht", "Height", "HT.", "Pos", "Pos.", "HT", "HGT."]

# Output field -> (substrings of the lower-cased header that feed it, substrings that exclude it).
FIELD_RULES: list[tuple[str, list[str], list[str]]] = [
    ("player_name", ["name"], []),
    ("jersey", ["num", "no", "#"], []),
    ("height", ["ht", "height", "hgt"], ["weight"]),
    ("weight", ["weight", "wt"], []),
    ("class_year", ["year", "yr", "cl"], []),
]

ROSTER_FIELDS = [f for f, _, _ in FIELD_RULES]


def header_matches(h: Column, include: list[str], exclude: list[str]) -> Column:
    """True when the lower-cased header contains one of ``include`` and none of ``exclude``."""
    low = F.lower(h)
    cond = F.lit(False)
    for k in include:
        cond = cond | low.contains(k)
    for k in exclude:
        cond = cond & ~low.contains(k)
    return F.coalesce(cond, F.lit(False))


def header_field(h: Column, rules=FIELD_RULES) -> Column:
    """The first field whose rule matches the header, else null."""
    out = None
    for field, inc, exc in rules:
        cond = header_matches(h, inc, exc)
        out = F.when(cond, F.lit(field)) if out is None else out.when(cond, F.lit(field))
    return out


def roster_table(tables: Column, markers: list[str] = ROSTER_MARKERS) -> Column:
    """The first table with a body row and a header cell equal to one of the markers; null if none."""
    marks = F.array(*[F.lit(m) for m in markers])
    return F.get(F.filter(tables, lambda t: (F.size(t["rows"]) > 0)
                          & F.coalesce(F.arrays_overlap(t["headers"], marks), F.lit(False))), 0)


def field_value(headers: Column, cells: Column, include: list[str], exclude: list[str]) -> Column:
    """First non-null cell, in column order, whose header matches the rule."""
    z = F.arrays_zip(headers.alias("h"), cells.alias("c"))
    hit = F.filter(z, lambda e: header_matches(e["h"], include, exclude) & e["c"].isNotNull())
    return F.get(hit, 0)["c"]


def harmonized_fields(headers: Column, cells: Column, rules=FIELD_RULES) -> list[Column]:
    """One column per roster field, each the first matching non-null cell of the row."""
    return [field_value(headers, cells, inc, exc).alias(field) for field, inc, exc in rules]
