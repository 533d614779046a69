"""From raw topic records to typed, validated transactions.

One pass decodes every record: UTF-8 check, JSON parse into a variant, then the six fields.
Validation and error routing are Column expressions over that pass, so a record is classified
exactly once and accepted rows and rejects always add up to the record count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.parsing import (amount_value, event_time_parts, field_variant, round_half_even_exact,
                                         string_value)

POSITION = ["topic", "partition", "offset"]
TRANSACTION_FIELDS = ["transaction_id", "card_id", "amount", "event_time", "offset_minutes",
                      "location", "merchant_category"]
PARSED_COLUMNS = POSITION + ["broker_time"] + TRANSACTION_FIELDS
PAYLOAD_KEYS = ["transaction_id", "card_id", "amount", "timestamp", "location", "merchant_category"]

# characters str.strip() removes: Unicode white space plus the ASCII separators 0x1C-0x1F
_STRIP_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
_UUID_HEX = r"\A[0-9a-fA-F]{32}\z"
# Numbers that stand in for bare words that some JSON writers emit as numbers
_NON_FINITE = {"NaN": 1.234567891e305, "Infinity": 1.234567892e305, "-Infinity": 1.234567893e305}


def _with_stand_ins(text: Column) -> Column:
    """JSON text with the bare words NaN and +-Infinity, where a value may stand, as numbers."""
    for word, number in _NON_FINITE.items():
        text = F.regexp_replace(text, rf"([:\[,]\s*){word}(?=\s*[,\]}}])", f"$1{number!r}")
    return text


def _without_stand_ins(number: Column) -> Column:
    value = number
    for word, stand_in in _NON_FINITE.items():
        value = F.when(number == stand_in, F.lit(float(word))).otherwise(value)
    return value


def decode_records(records: DataFrame) -> DataFrame:
    """Every record with its decode state and the six typed fields.

    Adds: ``utf8_ok``, ``json_ok`` (one JSON value, nothing after it), ``is_object``, ``broker_time``
    and the transaction fields (null unless the record is an object). The work is staged in
    projections so that the JSON document is parsed once and each field is extracted once.
    """
    text = F.col("value").cast("string")
    records = spread(records)
    stage1 = records.select(
        *[F.col(c) for c in POSITION],
        F.col("timestamp").alias("broker_time"),
        F.col("value"),
        F.coalesce(F.is_valid_utf8(text), F.lit(False)).alias("utf8_ok"),
    )
    non_finite = text.contains("NaN") | text.contains("Infinity")

    def parsed(wrapped: Column) -> Column:
        # JSON readers may accept NaN and Infinity as numbers
        loose = F.when(non_finite, F.try_parse_json(_with_stand_ins(wrapped)))
        return F.coalesce(F.try_parse_json(wrapped), loose)

    # The parser stops after the first JSON value. A text that is valid both as the one member of an
    # object and as the one element of an array is a single value with nothing after it.
    member = parsed(F.concat(F.lit('{"v":'), text, F.lit("}")))
    element = parsed(F.concat(F.lit("["), text, F.lit("]")))
    stage2 = stage1.select(
        "*",
        F.when(F.col("utf8_ok") & element.isNotNull(), F.try_variant_get(member, "$.v", "variant")).alias("_doc"),
    )
    stage3 = stage2.select("*", F.schema_of_variant("_doc").alias("_kind"))
    json_ok = F.col("_doc").isNotNull()
    stage4 = stage3.select(
        *POSITION, "broker_time", "value", "utf8_ok",
        json_ok.alias("json_ok"),
        (json_ok & F.col("_kind").startswith("OBJECT")).alias("is_object"),
        "_doc",
    )
    doc = F.when(F.col("is_object"), F.col("_doc"))
    stage5 = stage4.select(
        *POSITION, "broker_time", "value", "utf8_ok", "json_ok", "is_object",
        *[field_variant(doc, name).alias(f"_v_{name}") for name in PAYLOAD_KEYS],
    )
    stage6 = stage5.select(
        *POSITION, "broker_time", "value", "utf8_ok", "json_ok", "is_object",
        *[F.col(f"_v_{name}") for name in PAYLOAD_KEYS],
        *[F.schema_of_variant(f"_v_{name}").alias(f"_k_{name}") for name in PAYLOAD_KEYS],
    )
    instant, offset = event_time_parts(F.col("_v_timestamp"), F.col("_k_timestamp"))
    decoded = stage6.select(
        *POSITION, "broker_time", "value", "utf8_ok", "json_ok", "is_object",
        string_value(F.col("_v_transaction_id"), F.col("_k_transaction_id")).alias("transaction_id"),
        string_value(F.col("_v_card_id"), F.col("_k_card_id")).alias("card_id"),
        _without_stand_ins(amount_value(F.col("_v_amount"), F.col("_k_amount"))).alias("amount"),
        instant.alias("event_time"),
        offset.alias("offset_minutes"),
        string_value(F.col("_v_location"), F.col("_k_location")).alias("location"),
        string_value(F.col("_v_merchant_category"), F.col("_k_merchant_category")).alias("merchant_category"),
    )
    return evaluate_once(decoded)


def spread(records: DataFrame) -> DataFrame:
    """Round-robin the records over the cluster's cores when the scan yields fewer partitions.

    Decoding JSON is CPU-bound; a topic stored in a few large row groups would otherwise be
    decoded by a few tasks. Streaming inputs and well-split scans pass through unchanged.
    """
    if records.isStreaming:
        return records
    try:
        cores = records.sparkSession.sparkContext.defaultParallelism
        partitions = records.rdd.getNumPartitions()
    except Exception:
        return records
    return records.repartition(cores) if partitions < cores else records


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute each column once per row.

    The optimizer pushes filters below projections by inlining column definitions, which
    would re-parse the JSON document for every reference in a validation predicate. Passing
    the row through a one-row generator keeps later filters above it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def parse_messages(records: DataFrame) -> DataFrame:
    """One typed row per record that is valid UTF-8 and one JSON object; others are dropped."""
    return decode_records(records).filter("is_object").select(*PARSED_COLUMNS)


def _failed(checks: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks]))


def standard_checks(df: DataFrame) -> Column:
    """Deployed field rules; returns the failing field names in field order."""
    card_len = F.length("card_id")
    return _failed([
        ("transaction_id", F.col("transaction_id").isNull()),
        ("card_id", F.col("card_id").isNull() | (card_len < 1) | (card_len > 50)),
        ("amount", F.col("amount").isNull() | F.isnan("amount") | ~(F.col("amount") > 0)),
        ("timestamp", F.col("event_time").isNull()),
        ("location", F.col("location").isNull() | (F.col("location") == "")),
        ("merchant_category", F.col("merchant_category").isNull() | (F.col("merchant_category") == "")),
    ])


def stripped_card(card: Column) -> Column:
    return F.regexp_replace(card, _STRIP_PATTERN, "")


def uuid_hex(transaction_id: Column) -> Column:
    """The id with urn:/uuid: prefixes, outer braces and hyphens removed."""
    no_prefix = F.regexp_replace(F.regexp_replace(transaction_id, "urn:", ""), "uuid:", "")
    no_braces = F.regexp_replace(no_prefix, r"\A[{}]+|[{}]+\z", "")
    return F.regexp_replace(no_braces, "-", "")


def strict_checks(df: DataFrame) -> Column:
    amount = F.col("amount")
    card = stripped_card(F.col("card_id"))
    return _failed([
        ("transaction_id", F.col("transaction_id").isNull()
         | ~F.coalesce(uuid_hex(F.col("transaction_id")).rlike(_UUID_HEX), F.lit(False))),
        ("card_id", F.col("card_id").isNull() | (card == "")),
        ("amount", amount.isNull() | F.isnan(amount) | (amount < 0) | (amount > 1_000_000)),
        ("timestamp", F.col("event_time").isNull()),
        ("location", F.col("location").isNull()),
        ("merchant_category", F.col("merchant_category").isNull()),
    ])


def validate_standard(parsed: DataFrame) -> DataFrame:
    failed = standard_checks(parsed)
    return parsed.select(*POSITION, (F.size(failed) == 0).alias("valid"), failed.alias("failed_fields"))


def with_strict_validation(parsed: DataFrame) -> DataFrame:
    """Adds ``valid``, ``failed_fields`` and the cleaned ``card_id`` and ``amount``."""
    failed = strict_checks(parsed)
    out = parsed.withColumn("failed_fields", failed).withColumn("valid", F.size(failed) == 0)
    card_ok = ~F.array_contains("failed_fields", "card_id")
    amount_ok = ~F.array_contains("failed_fields", "amount")
    return (out.withColumn("card_id", F.when(card_ok, stripped_card(F.col("card_id"))))
            .withColumn("amount", F.when(amount_ok, round_half_even_exact(F.col("amount"), 2))))


def validate_strict(parsed: DataFrame) -> DataFrame:
    return with_strict_validation(parsed).select(*POSITION, "valid", "failed_fields", "card_id", "amount")


def route_errors(records: DataFrame) -> DataFrame:
    """Every record with ``error_type``: ProcessingError, JSONDecodeError, ValidationError or null."""
    decoded = decode_records(records)
    failed = strict_checks(decoded)
    error = (F.when(F.col("value").isNull() | ~F.col("utf8_ok"), F.lit("ProcessingError"))
             .when(~F.col("json_ok"), F.lit("JSONDecodeError"))
             .when(~F.col("is_object") | (F.size(failed) > 0), F.lit("ValidationError")))
    return decoded.withColumn("failed_fields", failed).withColumn("error_type", error)


def dead_letters(routed: DataFrame) -> DataFrame:
    """Envelope per rejected record: text (1,000 characters, 500 for a processing error), error, position."""
    text = F.coalesce(F.make_valid_utf8(F.col("value").cast("string")), F.lit(""))
    limit = F.when(F.col("error_type") == "ProcessingError", 500).otherwise(1000)
    message = (F.when(F.col("error_type") == "ProcessingError",
                      F.when(F.col("value").isNull(), F.lit("record has no value"))
                      .otherwise(F.lit("value is not valid UTF-8")))
               .when(F.col("error_type") == "JSONDecodeError", F.lit("value is not a single JSON document"))
               .when(~F.col("is_object"), F.lit("JSON value is not an object"))
               .otherwise(F.concat(F.lit("invalid fields: "), F.array_join("failed_fields", ", "))))
    return routed.filter(F.col("error_type").isNotNull()).select(
        F.substring(text, 1, limit).alias("original_message"),
        "error_type",
        message.alias("error_message"),
        F.current_timestamp().alias("timestamp"),
        *POSITION,
    )


def ingest_standard(records: DataFrame) -> DataFrame:
    """Accepted transactions under the deployed rules; fields unchanged."""
    decoded = decode_records(records)
    return decoded.filter(F.col("is_object") & (F.size(standard_checks(decoded)) == 0)).select(*PARSED_COLUMNS)


def rejected_standard(records: DataFrame) -> DataFrame:
    """(hour, error) of every record that the deployed rules turn away, by broker time.

    The error is ``Invalid JSON`` for text that is no JSON document, and ``Processing error`` for
    records without a value, other bytes, JSON that is no object and fields that fail a check.
    """
    decoded = decode_records(records)
    accepted = F.col("is_object") & (F.size(standard_checks(decoded)) == 0)
    return decoded.filter(~accepted).select(
        F.date_trunc("hour", "broker_time").alias("hour"),
        F.when(F.col("utf8_ok") & ~F.col("json_ok"), "Invalid JSON").otherwise("Processing error").alias("error"))


def ingest_strict_split(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted cleaned transactions, dead-letter envelopes) from one classification pass."""
    routed = route_errors(records)
    accepted = with_strict_validation(routed.filter(F.col("error_type").isNull())).select(*PARSED_COLUMNS)
    return accepted, dead_letters(routed)


def ingest_strict(records: DataFrame) -> DataFrame:
    return ingest_strict_split(records)[0]


def rejected_count(records: DataFrame) -> DataFrame:
    """One row: records, accepted and rejected under the deployed rules."""
    decoded = decode_records(records)
    ok = decoded["is_object"] & (F.size(standard_checks(decoded)) == 0)
    return decoded.agg(F.count(F.lit(1)).alias("records"),
                       F.count_if(ok).alias("accepted"),
                       F.count_if(~ok).alias("rejected"))
