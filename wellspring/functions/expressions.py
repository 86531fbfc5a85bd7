"""Column expressions for time, flags, geography and text.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation, and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Naive time text as delivered: a date, optionally followed by hours and
# minutes and optionally seconds with a fraction.
NAIVE_TIME = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?)?$"
# Times that end in a zone designator; seconds and the zone's minutes are optional.
HAS_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"
SHORT_ZONED = r"^(.{10}[T ]\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?([+-]\d{2}|Z)(?::?(\d{2}))?$"
DIGITS = r"^-?\d+$"


def utc_instant(observed: Column) -> Column:
    """Delivered time text to a UTC instant.

    Digits only are epoch milliseconds; text with an offset or ``Z`` is
    converted; naive text (a date, ``yyyy-MM-dd HH:mm``, ISO with or without
    a fraction) is taken as UTC; anything else gives null. Naive text is
    padded by its length and given a ``Z`` rather than parsed by regex,
    which keeps the common paths to one cheap pattern test.
    """
    n = F.length(observed)
    naive_as_utc = (
        F.when(n == 10, F.concat(observed, F.lit("T00:00:00Z")))
        .when(n == 16, F.concat(observed, F.lit(":00Z")))
        .otherwise(F.concat(observed, F.lit("Z")))
    )
    part = lambda i, missing: F.coalesce(F.nullif(F.regexp_extract(observed, SHORT_ZONED, i), F.lit("")), F.lit(missing))
    zone = F.when(part(3, "") == "Z", "Z").otherwise(F.concat(part(3, ""), F.lit(":"), part(4, "00")))
    with_seconds = F.concat(part(1, ""), part(2, ":00"), zone)
    return (
        F.when(observed.rlike(DIGITS), epoch_millis(observed.try_cast("bigint")))
        .when(observed.rlike(HAS_ZONE), F.coalesce(F.try_to_timestamp(observed), F.try_to_timestamp(with_seconds)))
        .when(observed.rlike(NAIVE_TIME), F.try_to_timestamp(naive_as_utc))
    )


# Largest epoch-millisecond magnitude read as a time (about year 287,000);
# beyond it the number is not a time and gives null instead of an overflow.
MAX_EPOCH_MILLIS = 9_000_000_000_000_000


def epoch_millis(millis: Column) -> Column:
    """Epoch milliseconds to an instant; out-of-range numbers give null."""
    return F.when(F.abs(millis) <= F.lit(MAX_EPOCH_MILLIS), F.timestamp_millis(millis))


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def text_date(text: Column) -> Column:
    """Date written in the first 10 characters of a text; empty or bad gives null."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def water_year(d: Column) -> Column:
    """Water year (1 October to 30 September), named for the year it ends."""
    return (F.year(d) + (F.month(d) >= 10).cast("int")).cast("int")


def join_flags(flags: Column) -> Column:
    """Space-join flag fields in order, skipping null, empty and 'None'; null if none.

    ``array_join`` skips null elements; ``array_remove`` drops the empty and
    'None' texts (both are code-generated, unlike a lambda ``filter``).
    """
    kept = F.array_remove(F.array_remove(flags, F.lit("")), F.lit("None"))
    return F.nullif(F.array_join(kept, " "), F.lit(""))


def clean_value(value: Column, sentinel_max: Column, negative_ok: Column) -> Column:
    """Null missing, NaN, sentinel and impossible negative values; zero stays."""
    null = F.lit(None).cast("double")
    return (
        F.when(value.isNull() | F.isnan(value), null)
        .when(sentinel_max.isNotNull() & (value <= sentinel_max), null)
        .when((value < 0) & (negative_ok == F.lit(False)), null)
        .otherwise(value)
    )


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


# Unicode white space (tab to carriage return, space, next line, no-break
# space, ogham space, the en-quad to hair spaces, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic space),
# written out so that every engine reading these patterns agrees.
WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def collapse_space(text: Column) -> Column:
    """Every run of white space as one space."""
    return F.regexp_replace(text, WHITE_SPACE + "+", " ")


def strip_space(text: Column) -> Column:
    """White space removed at both ends."""
    return F.regexp_replace(text, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def fold_name(name: Column) -> Column:
    """Lower case, white-space runs as one space, trimmed; empty becomes null."""
    folded = F.trim(collapse_space(F.lower(name)))
    return F.nullif(folded, F.lit(""))


# Named HTML entities decoded in catalog labels, with their characters.
HTML_NAMED_ENTITIES = [("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"')]
NUMERIC_ENTITY = r"&#([0-9]+|[xX][0-9a-fA-F]+);"
ENTITY_TOKENS = r"(&#[0-9]+;|&#[xX][0-9a-fA-F]+;|&(?:amp|lt|gt|quot);|[^&]+|&)"


def _decode_code_point(token: Column) -> Column:
    body = F.regexp_extract(token, NUMERIC_ENTITY, 1)
    is_hex = F.lower(F.substring(body, 1, 1)) == F.lit("x")
    digits = F.regexp_replace(body, "^[xX]?0*", "")
    number = F.when(is_hex, F.conv(digits, 16, 10)).otherwise(digits)
    number = F.when(F.length(digits) <= 7, number).try_cast("bigint")  # longer ones are beyond the last character
    utf32 = F.unhex(F.lpad(F.hex(number), 8, "0"))
    return F.when(number.between(1, 0x10FFFF), F.decode(utf32, "UTF-32")).otherwise(token)


def _decode_token(token: Column) -> Column:
    out = F.when(token.rlike("^" + NUMERIC_ENTITY + "$"), _decode_code_point(token))
    for entity, char in HTML_NAMED_ENTITIES:
        out = out.when(token == F.lit(entity), F.lit(char))
    return out.otherwise(token)


def html_unescape(text: Column) -> Column:
    """Unescape &amp; &lt; &gt; &quot; and numeric entities (&#39; &#x27; ...)
    in one pass: the text is split into entity and plain tokens and each
    entity is decoded once, so '&amp;lt;' becomes '&lt;', not '<'."""
    tokens = F.regexp_extract_all(text, F.lit(ENTITY_TOKENS), 1)
    out = F.array_join(F.transform(tokens, _decode_token), "")
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(out)


def title_words(text: Column) -> Column:
    """Trim, then capitalise each word with the rest lower case; a new word
    starts after a space, hyphen or apostrophe. Empty becomes null."""
    lowered = F.lower(F.trim(text))
    tokens = F.regexp_extract_all(lowered, F.lit(r"([^ \-']+|[ \-']+)"), 1)
    capitalised = F.transform(
        tokens, lambda tok: F.concat(F.upper(F.substring(tok, 1, 1)), F.substring(tok, F.lit(2), F.length(tok)))
    )
    return F.nullif(F.array_join(capitalised, ""), F.lit(""))
