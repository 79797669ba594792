"""Column expressions: seasons, text clean-up, URLs and display formats.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation and cost nothing extra at scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# White space runs as the pages and feeds write them; the no-break space counts.
WS_RUN = r"[\s\u00a0]+"


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---- seasons -----------------------------------------------------------------

def season_start(c: ColumnOrName) -> Column:
    """'2014-15' -> 2014: the first four characters as an integer; null if they are not digits."""
    return F.substring(_c(c), 1, 4).try_cast("int")


def is_season_label(c: ColumnOrName) -> Column:
    """True for 'YYYY-YY' labels whose second part is (start + 1) mod 100."""
    c = _c(c)
    start = F.substring(c, 1, 4).try_cast("int")
    end = F.substring(c, 6, 2).try_cast("int")
    return F.coalesce(
        c.rlike(r"^[0-9]{4}-[0-9]{2}$") & (end == F.pmod(start + 1, F.lit(100))),
        F.lit(False),
    )


def format_season(c: ColumnOrName, style: ColumnOrName) -> Column:
    """Spell a 'YYYY-YY' label as 'short' (unchanged), 'start' ('2014') or 'long' ('2014-2015')."""
    c, style = _c(c), _c(style)
    start = season_start(c)
    return (F.when(style == "short", c)
            .when(style == "start", start.cast("string"))
            .when(style == "long", F.concat(start.cast("string"), F.lit("-"), (start + 1).cast("string"))))


def season_label(start: ColumnOrName) -> Column:
    """2014 -> '2014-15'."""
    s = _c(start)
    return F.concat(s.cast("string"), F.lit("-"), F.lpad(F.pmod(s + 1, F.lit(100)).cast("string"), 2, "0"))


def label_era(start: ColumnOrName, cutoff: int = 2021) -> Column:
    """'pre' before the cutoff start year, 'post' from it on; null stays null."""
    s = _c(start)
    return F.when(s < cutoff, F.lit("pre")).when(s >= cutoff, F.lit("post"))


# ---- text ----------------------------------------------------------------------

def collapse_ws(c: ColumnOrName) -> Column:
    """Collapse white space runs to one space and trim."""
    return F.trim(F.regexp_replace(_c(c), WS_RUN, " "))


def normalize_name(c: ColumnOrName) -> Column:
    """Lower-cased, white space collapsed and trimmed: the key that makes case and spacing irrelevant."""
    return collapse_ws(F.lower(_c(c)))


def name_key(c: ColumnOrName) -> Column:
    """A 64-bit key of the normalised name, the same in every run and data set."""
    n = normalize_name(c)
    return F.when(n.isNotNull(), F.xxhash64(n))


def drop_last_word(c: ColumnOrName) -> Column:
    """'Big 12 Conference' -> 'Big 12'; one word gives ''; null stays null."""
    words = F.regexp_extract_all(_c(c), F.lit(r"\S+"), 0)
    return F.when(_c(c).isNotNull(),
                  F.array_join(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), " "))


def blank_to_null(c: ColumnOrName) -> Column:
    """Null for empty or space-only strings, the value otherwise."""
    c = _c(c)
    return F.when(F.trim(c) != "", c)


# ---- URLs ----------------------------------------------------------------------

def force_https(c: ColumnOrName) -> Column:
    """Turn a leading 'http://' (any case) into 'https://'; other schemes are left alone."""
    return F.regexp_replace(_c(c), r"(?i)^http://", "https://")


def ensure_trailing_slash(c: ColumnOrName) -> Column:
    """Append '/' unless the value already ends with one."""
    c = _c(c)
    return F.when(c.endswith("/"), c).otherwise(F.concat(c, F.lit("/")))


def normalize_site(c: ColumnOrName) -> Column:
    """https scheme and a closing slash; applying it twice changes nothing."""
    return ensure_trailing_slash(force_https(c))


def fill_template(template: ColumnOrName, value: ColumnOrName, prefix: ColumnOrName) -> Column:
    """Replace every 'YEAR' in the template by prefix + value."""
    return F.replace(_c(template), F.lit("YEAR"), F.concat(_c(prefix), _c(value)))


def join_url(base: ColumnOrName, path: ColumnOrName) -> Column:
    """Plain concatenation, not URL resolution."""
    return F.concat(_c(base), _c(path))


# ---- display formats -------------------------------------------------------------

def round_metric(c: ColumnOrName, digits: int) -> Column:
    """Round half to even, as dashboards that follow IEC 60559 do."""
    return F.bround(_c(c), digits)


def trimmed_number(c: ColumnOrName, digits: int) -> Column:
    """12.5 -> '12.5', 13.0 -> '13': at most ``digits`` (one or more) decimals, half to even, without trailing zeros."""
    text = F.bround(_c(c).cast("double"), digits).cast(f"decimal(30,{digits})").cast("string")
    return F.regexp_replace(text, r"\.?0+$", "")


def percent_trimmed(c: ColumnOrName) -> Column:
    """0.5 -> '50%', 0.5701 -> '57.01%', 1 -> '100%': four decimals of the fraction, no trailing zeros."""
    c = _c(c)
    pct = (F.bround(c, 4) * 100).cast("decimal(20,2)").cast("string")
    text = F.regexp_replace(F.regexp_replace(pct, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(c.isNotNull(), F.concat(text, F.lit("%")))


def percent_fixed(c: ColumnOrName) -> Column:
    """0.53125 -> '53.12%': the fraction times 100, rounded half to even, with two decimals."""
    c = _c(c)
    return F.when(c.isNotNull(),
                  F.concat(F.bround(c * 100, 2).cast("decimal(20,2)").cast("string"), F.lit("%")))


def truncate_label(c: ColumnOrName, width: int = 20) -> Column:
    """Names longer than ``width`` characters keep ``width - 3`` of them plus '...'."""
    c = _c(c)
    return F.when(F.char_length(c) > width,
                  F.concat(F.substring(c, 1, width - 3), F.lit("..."))).otherwise(c)


def row_label(pairs: list[tuple[str, ColumnOrName]], sep: str = "\n") -> Column:
    """'name: value' lines describing a row; a null value reads 'NA'."""
    parts = [F.concat(F.lit(f"{k}: "), F.coalesce(_c(v).cast("string"), F.lit("NA"))) for k, v in pairs]
    return F.concat_ws(sep, *parts)
