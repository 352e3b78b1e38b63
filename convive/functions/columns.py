"""Column expressions.

All helpers return ``Column`` objects built from Spark's built-in functions,
so they stay inside whole-stage code generation (higher-order array
functions are evaluated by the interpreter but never leave the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# 2**52: the md5-based uniforms use the first 13 hex digits (52 bits).
_TWO_POW_52 = 4503599627370496.0
_MICROS_PER_DAY = 86_400_000_000


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def trim_ws(x) -> Column:
    """Remove leading and trailing white space (space, tab, line breaks)."""
    x = _c(x)
    # Looking through a whole text takes long, and most have no white space at their ends.
    ends = F.concat(F.substring(x, 1, 1), F.substring(x, -2, 2))
    return F.when(ends.rlike(r"\s"), F.regexp_replace(x, r"^\s+|\s+$", "")).otherwise(x)


def parse_stars(raw) -> Column:
    """Star rating typed as text -> integer 1..5, or null when not exactly
    one of 1..5 with an optional ".0" after trimming white space."""
    t = trim_ws(raw)
    return F.when(t.rlike(r"^[1-5](\.0)?$"), F.substring(t, 1, 1).cast("int"))


def norm_text(text) -> Column:
    """Trimmed, lower-cased text; null when null or empty after trimming."""
    return F.nullif(F.lower(trim_ws(text)), F.lit(""))


def text_key(text) -> Column:
    """A 256-bit digest of the normalised text, used as a compact join key
    in place of the full text."""
    return F.sha2(norm_text(text), 256)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def vec_to_double(v) -> Column:
    return F.transform(_c(v), lambda x: x.cast("double"))


def dot(a, b) -> Column:
    """Dot product of two numeric arrays, summed in array order in double."""
    return F.aggregate(
        F.zip_with(_c(a), _c(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, x: acc + x,
    )


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance on a sphere of radius 6371.0 km (atan2 form)."""
    p1, l1, p2, l2 = (F.radians(_c(v)) for v in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2)
    return F.lit(EARTH_RADIUS_KM) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def log_sigmoid(x) -> Column:
    """ln(1 / (1 + exp(-x))) without overflow."""
    x = _c(x)
    return F.when(x >= 0, -F.log1p(F.exp(-x))).otherwise(x - F.log1p(F.exp(x)))


def sigmoid(x) -> Column:
    x = _c(x)
    return F.when(x >= 0, 1 / (1 + F.exp(-x))).otherwise(F.exp(x) / (1 + F.exp(x)))


def uniform(seed, *keys) -> Column:
    """Deterministic uniform in [0, 1) from a seed and key columns.

    The first 52 bits of md5(seed | key1 | key2 ...) divided by 2**52: the
    same value for a row whatever the partitioning or row order.
    """
    parts = [F.lit(str(seed))] + [_c(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(_TWO_POW_52)


def round_half_up(x, digits: int) -> Column:
    """Round half away from zero; ``+ 0.0`` turns a negative zero into 0.0."""
    return F.round(_c(x), digits) + F.lit(0.0)


def utc_timestamp(text: str) -> Column:
    """A timestamp literal for an ISO date/time read as UTC."""
    from datetime import datetime, timezone

    t = datetime.fromisoformat(text)
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    micros = int(round(t.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))
