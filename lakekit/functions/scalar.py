"""Column expressions built only from Spark built-ins (JVM side, whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(col(ts).cast("timestamp"))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour (0-23) of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(col(ts).cast("timestamp"))
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def epoch_to_time(c, unit: str = "micros") -> Column:
    """Epoch number to a timestamp; integer arithmetic, no float division."""
    c = col(c)
    if unit == "micros":
        return F.timestamp_micros(c)
    if unit == "millis":
        return F.timestamp_millis(c)
    if unit == "seconds":
        return F.timestamp_seconds(c)
    if unit == "nanos":
        return F.timestamp_micros(F.floor(c / F.lit(1000)).cast("long"))
    raise ValueError(f"unknown epoch unit {unit!r}")


def format_time(c, pattern: str) -> Column:
    """``date_format`` with a Java pattern such as ``MMM d, yyyy`` or ``HH:mm:ss``."""
    return F.date_format(col(c), pattern)


def extract_after(c, sep: str = "@") -> Column:
    """Text after the first ``sep``; '' when absent; null stays null."""
    return F.regexp_extract(col(c), f"{_re_escape(sep)}(.*)", 1)


def _re_escape(s: str) -> str:
    import re
    return re.escape(s)


def to_minor_units(c) -> Column:
    """Times 100, truncated toward zero to INT (0.29 gives 28)."""
    return (col(c) * F.lit(100)).cast("int")


def decode_utf8(c) -> Column:
    """Binary bytes as UTF-8 text; null stays null."""
    return col(c).cast("string")


def json_path(c, path: str) -> Column:
    """Value at ``a.b.c`` (or ``a:b:c``) inside JSON text; null when absent or unparseable."""
    p = path.replace(":", ".")
    return F.get_json_object(col(c), "$." + p)


def parse_json(text, schema: T.StructType) -> Column:
    """Parses text that must be one complete JSON object; read the result by :func:`json_field`.

    The text becomes the first of two elements of an array, and a number follows the array.
    Only a text that is one whole value leaves the array with two elements and the number in
    reach: cut-off text, trailing text and several objects all fail.  Names in single quotes
    and NaN are no JSON either.
    """
    whole = T.StructType([T.StructField("record", T.ArrayType(schema)), T.StructField("end", T.IntegerType())])
    return F.from_json(F.concat(F.lit('{"record":['), col(text), F.lit(',{}],"end":1}')), whole,
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def json_parsed(parsed) -> Column:
    """Whether the text of a column made by :func:`parse_json` was one complete JSON object."""
    parsed = col(parsed)
    whole = (parsed["end"] == 1) & (F.size(parsed["record"]) == 2) & parsed["record"][0].isNotNull()
    return F.coalesce(whole, F.lit(False))


def json_field(parsed, *path: str) -> Column:
    """A field, by the names that lead to it, of a column made by :func:`parse_json`.

    Null when the text was not one object."""
    value = col(parsed)["record"][0]
    for name in path:
        value = value[name]
    return F.when(json_parsed(parsed), value)


def is_json_object(text) -> Column:
    """True when the text is one complete JSON object, by the parse of :func:`parse_json`."""
    return json_parsed(parse_json(text, T.StructType([T.StructField("any", T.StringType())])))


def mask_keep_last(c, keep: int = 2, width: int | None = None) -> Column:
    """Stars for all but the last ``keep`` code points.

    The length is kept, or exactly ``width`` stars are used when given.  Text of
    ``keep`` characters or fewer is returned unchanged; null stays null.
    """
    c = col(c)
    n = F.char_length(c)
    tail = F.substring(c, F.greatest(n - F.lit(keep) + 1, F.lit(1)), keep) if keep > 0 else F.lit("")
    stars = F.lit("*" * width) if width is not None else F.repeat(F.lit("*"), n - F.lit(keep))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(n <= keep, c).otherwise(F.concat(stars, tail))


def format_price_label(name, price_int, factor: float = 0.8) -> Column:
    """``<name>: now $<round(price * factor)>`` with halves rounded away from zero."""
    sale = F.round(col(price_int).cast("decimal(20,0)") * F.lit(factor).cast("decimal(4,2)"), 0).cast("long")
    return F.concat(col(name), F.lit(": now $"), sale.cast("string"))


def first_char_upper(c) -> Column:
    """Upper-cased first code point; null for null or empty text."""
    c = col(c)
    return F.when(F.char_length(c) > 0, F.upper(F.substring(c, 1, 1)))


def parse_time_parts(c, fmt: str | None = None) -> dict[str, Column]:
    """Text to timestamp (null when it does not parse), plus its UTC date and hour."""
    ts = F.try_to_timestamp(col(c), F.lit(fmt)) if fmt else col(c).try_cast("timestamp")
    return {"ts": ts, "date": utc_date(ts), "hour": utc_hour(ts)}


def shift_date(c, months: int = 0, days: int = 0) -> Column:
    """Calendar arithmetic on a date or timestamp: whole months (clamped to month
    end), then days."""
    out = col(c)
    if months:
        out = F.add_months(out, months)
    if days:
        out = F.date_add(out, days)
    return out


def row_hash(df) -> Column:
    """A 64-bit hash of every column of a row (maps by their sorted entries, since
    map hashing is not defined); equal rows hash equally."""
    cols = [F.array_sort(F.map_entries(F.col(f"`{f.name}`"))) if isinstance(f.dataType, T.MapType)
            else F.col(f"`{f.name}`") for f in df.schema.fields]
    return F.xxhash64(*cols)
