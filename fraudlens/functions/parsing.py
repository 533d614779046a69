"""Columns for reading transaction payloads: JSON fields, event times, exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DDTHH:MM:SS, optional fraction, optional Z or +-HH:MM
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})?\z"
DIGITS_PATTERN = r"^\d+\z"
DECIMAL_TEXT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# Unix seconds of the first second of year 1 and the last of year 9999
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799
NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def variant_type(variant_field: Column) -> Column:
    """Type name of a variant value ('STRING', 'BIGINT', 'DECIMAL(5,2)', 'OBJECT<..>', ...)."""
    return F.schema_of_variant(variant_field)


def is_json_number(type_name: Column) -> Column:
    return type_name.isin(*NUMERIC_TYPES) | type_name.startswith("DECIMAL")


def field_variant(doc: Column, field: str) -> Column:
    """The field of a JSON object as a variant (null when missing)."""
    return F.try_variant_get(doc, f"$.{field}", "variant")


def string_value(value: Column, kind: Column) -> Column:
    """The JSON string, unchanged; null when missing, JSON null or not a string."""
    return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))


def amount_value(value: Column, kind: Column) -> Column:
    """A JSON number, or a string holding a decimal number, as double; otherwise null."""
    text = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    return (F.when(is_json_number(kind), F.try_variant_get(value, "$", "double"))
            .when(text.rlike(DECIMAL_TEXT_PATTERN), text.cast("double")))


ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"


def event_time_parts(value: Column, kind: Column) -> tuple[Column, Column]:
    """(UTC instant, written offset in minutes) of the payload's event time.

    Text in ISO form is read on its own clock and moved to UTC by its offset (none means UTC);
    a JSON number or a digit-only string is Unix seconds. Impossible dates give null. Fractions
    beyond microseconds are cut.
    """
    text = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    number = F.when(is_json_number(kind), F.try_variant_get(value, "$", "double"))
    iso = text.rlike(ISO_PATTERN)
    micro_text = F.regexp_replace(text, r"(\.\d{6})\d+", "$1")
    iso_instant = F.try_to_timestamp(micro_text, F.lit(ISO_FORMAT))
    zone = F.regexp_extract(text, r"(Z|[+-]\d{2}:\d{2})$", 1)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    zone_minutes = F.when(zone.isin("", "Z"), F.lit(0)).otherwise(
        sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")))
    epoch_seconds = F.coalesce(number, F.when(text.rlike(DIGITS_PATTERN), text.cast("double")))
    epoch_instant = F.when(epoch_seconds.isNotNull() & (epoch_seconds >= FIRST_SECOND) & (epoch_seconds < LAST_SECOND + 1),
                           F.timestamp_micros((epoch_seconds * F.lit(1_000_000)).cast("bigint")))
    instant = F.when(iso, iso_instant).otherwise(epoch_instant)
    offset = F.when(instant.isNull(), F.lit(None).cast("int")).when(iso, zone_minutes).otherwise(F.lit(0))
    return instant, offset.cast("int")


def round_half_even_exact(x: Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals from its exact binary value, ties to even.

    ``bround`` rounds the shortest decimal text of the double, which differs from the exact
    value only when that text is itself a tie (for example 2.675, stored just below it). Those
    ties are settled by the sign of ``x * 10^(places+1) - digits``, computed without error by
    splitting ``x`` into two halves (Dekker's product).
    """
    scale = 10 ** (places + 1)
    text = x.cast("string")
    tie = text.rlike(r"^-?\d+\.\d{" + str(places) + r"}5$")
    digits = F.regexp_replace(text, r"[.\-]", "").cast("double") * F.when(x < 0, -1.0).otherwise(1.0)
    splitter = F.lit(134217729.0) * x
    hi = splitter - (splitter - x)
    lo = x - hi
    product = x * F.lit(float(scale))
    error = (hi * F.lit(float(scale)) - product) + lo * F.lit(float(scale))
    diff = F.when(product == digits, error).otherwise(product - digits)
    unit = F.lit(10.0 ** -places)
    toward_zero = F.when(x >= 0, F.floor(x / unit)).otherwise(F.ceil(x / unit))
    # when the exact value lies beyond the tie, round away from zero; when below, toward zero
    away = F.when(x >= 0, toward_zero + 1).otherwise(toward_zero - 1)
    even = F.when(toward_zero % 2 == 0, toward_zero).otherwise(away)
    above = F.when(x >= 0, diff > 0).otherwise(diff < 0)
    below = F.when(x >= 0, diff < 0).otherwise(diff > 0)
    tie_result = F.when(above, away).when(below, toward_zero).otherwise(even) * unit
    return F.when(x.isNull() | F.isnan(x), x).when(tie, F.round(tie_result, places)).otherwise(
        F.bround(x, places))


def tenths_text(x: Column) -> Column:
    """Text of a double in [0, 8) to one decimal, rounded from its exact binary value, ties to even.

    ``x * 2^51`` is an integer for such doubles, so the rounding is done on whole numbers.
    """
    two51 = 2 ** 51
    n = (x * F.lit(float(two51))).cast("bigint") * F.lit(10)
    q = F.floor(n / F.lit(two51)).cast("bigint")
    r = n - q * F.lit(two51)
    half = F.lit(two51 // 2)
    tenths = F.when(r > half, q + 1).when((r == half) & (q % 2 == 1), q + 1).otherwise(q)
    return F.concat((tenths / 10).cast("bigint").cast("string"), F.lit("."),
                    (tenths % 10).cast("string"))


def round_half_up_decimal(x: Column, precision: int, scale: int) -> Column:
    """Decimal of the given precision, rounded half away from zero in one step (no double rounding).

    Null where the rounded value does not fit.
    """
    wide = x.try_cast(f"decimal({min(precision + 18, 38)},18)")
    return F.round(wide, scale).try_cast(f"decimal({precision},{scale})")
