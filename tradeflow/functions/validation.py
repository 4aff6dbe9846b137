"""Validation and parsing of raw trade payloads as Spark column expressions.

A payload is accepted only if its bytes are valid UTF-8 holding exactly one JSON
object.  It is parsed once into a VARIANT, and each of the seven trade fields is read
from it together with its JSON kind, so that a number sent as a string, a fraction
sent as a quantity or an over-long price can be told apart from a good value.

The first reason that applies, in this order, is the record's reject reason:

* ``not_json``     null value, invalid UTF-8, or not exactly one JSON object
* ``bad_type``     a text field that is neither a string nor null; a price that is not
                   a number, or needs more than 8 integer digits once rounded half up
                   to cents; a quantity that is not an integer in signed 32-bit range
* ``missing_key``  stock, trade_id, trade_type or trade_date absent or null
* ``bad_id``       trade_id not 8-4-4-4-12 hexadecimal digits (either case)
* ``bad_date``     trade_date not a real, zero-padded ``yyyy-MM-dd`` date
* ``bad_time``     trade_time a string but not ``HH:mm:ss`` within 00:00:00..23:59:59

Field names match exactly and unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.schema import KEY_FIELDS, PRICE_TYPE, STRING_FIELDS

# The reject reasons, in the order they are tested.
REJECT_REASONS = ("not_json", "bad_type", "missing_key", "bad_id", "bad_date", "bad_time")

# Canonical textual forms that valid fields must match (whole string).
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# JSON white space allowed around the object.
JSON_SPACE = " \t\n\r"

# A whole JSON number.
NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOAT_KINDS = ("FLOAT", "DOUBLE")


def _present(kind: Column) -> Column:
    """The field is in the object and not JSON null."""
    return kind.isNotNull() & (kind != F.lit("VOID"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS, *_FLOAT_KINDS) | kind.startswith("DECIMAL")


def strict_date(text: Column) -> Column:
    """``text`` read as a zero-padded ``yyyy-MM-dd`` real calendar date, else null."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def payload_document(value: Column) -> Column:
    """The payload as a VARIANT object; null unless ``value``'s bytes are valid UTF-8
    holding exactly one JSON object."""
    text = value.cast("string")
    trimmed = F.btrim(text, F.lit(JSON_SPACE))
    is_object_text = trimmed.startswith("{") & trimmed.endswith("}")
    # Spark's JSON parsers stop after the first value and ignore what follows, so
    # ``{...} {...}`` would parse.  In the array ``[text,"digest of text"]`` the second
    # element is that digest exactly when the text is one whole JSON value: a text that
    # closes the array itself cannot hold its own digest.
    digest = F.md5(value)
    is_one_value = F.get_json_object(
        F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "$[1]").eqNullSafe(digest)
    # An object whose only closing brace is its last character has nothing after it.
    is_plain = text.startswith("{") & (F.instr(text, "}") == F.char_length(text))
    is_one_object = F.when(is_plain, True).otherwise(is_object_text & is_one_value)
    return F.when(F.is_valid_utf8(text) & is_one_object, F.try_parse_json(text))


def _number_in_text(value: Column) -> Column:
    """A VARIANT string that is one whole JSON number as that number; others unchanged."""
    text = F.try_variant_get(value, "$", "string")
    quoted = (F.schema_of_variant(value) == F.lit("STRING")) & text.rlike(NUMBER_PATTERN)
    return F.when(quoted, F.try_parse_json(text)).otherwise(value)


def parse_payload(records: DataFrame, value: str = "msg_value", numbers_in_text: bool = False) -> DataFrame:
    """``records`` plus the seven parsed trade fields and ``reject_reason``.

    Trade fields are null for rejected records and ``reject_reason`` is null for valid
    ones.  The work is split into successive projections (document, field values,
    field kinds, reason) so that each payload is parsed once per row: a single nested
    expression would repeat the parse in every conditional branch.  The output has
    one row per input row.  With ``numbers_in_text`` a price or quantity sent as a string
    counts as the number that the string spells.
    """
    kept = [F.col(c) for c in records.columns]
    names = ("stock", "trade_id", "price", "quantity", "trade_type", "trade_date", "trade_time")
    # The document comes out of a one-row generator: filters on the reject reason
    # then stop above it instead of being rewritten down to the raw bytes, which
    # would repeat the JSON parse in every term of the filter.
    docs = records.select(*kept, F.explode(F.array(payload_document(F.col(value)))).alias("_doc"))
    values = docs.select(*kept, F.col("_doc").isNull().alias("_not_json"),
                         *[F.variant_get("_doc", f"$.{n}", "variant").alias(f"_v_{n}") for n in names])
    if numbers_in_text:
        values = values.withColumns({c: _number_in_text(F.col(c)) for c in ("_v_price", "_v_quantity")})
    typed = values.select(
        *kept, "_not_json",
        *[F.schema_of_variant(f"_v_{n}").alias(f"_k_{n}") for n in names],
        *[F.try_variant_get(f"_v_{n}", "$", "string").alias(f"_t_{n}") for n in STRING_FIELDS],
        F.try_variant_get("_v_price", "$", PRICE_TYPE.simpleString()).alias("_price"),
        F.try_variant_get("_v_quantity", "$", "int").alias("_quantity"))

    kind = {n: F.col(f"_k_{n}") for n in names}
    text = {n: F.col(f"_t_{n}") for n in STRING_FIELDS}
    price, quantity = F.col("_price"), F.col("_quantity")
    bad_type = _present(kind["price"]) & (~_is_number(kind["price"]) | price.isNull())
    bad_type = bad_type | (_present(kind["quantity"])
                           & (~kind["quantity"].isin(*_INTEGER_KINDS) | quantity.isNull()))
    for n in STRING_FIELDS:
        bad_type = bad_type | (_present(kind[n]) & (kind[n] != F.lit("STRING")))
    missing_key = F.lit(False)
    for n in KEY_FIELDS:
        missing_key = missing_key | text[n].isNull()
    bad_id = ~text["trade_id"].rlike(UUID_PATTERN)
    bad_date = strict_date(text["trade_date"]).isNull()
    bad_time = text["trade_time"].isNotNull() & ~text["trade_time"].rlike(TIME_PATTERN)
    reason = (
        F.when(F.col("_not_json"), F.lit("not_json"))
        .when(bad_type, F.lit("bad_type"))
        .when(missing_key, F.lit("missing_key"))
        .when(bad_id, F.lit("bad_id"))
        .when(bad_date, F.lit("bad_date"))
        .when(bad_time, F.lit("bad_time"))
    )
    judged = typed.select(*kept, *[text[n] for n in STRING_FIELDS], price, quantity,
                          reason.alias("reject_reason"))
    valid = F.col("reject_reason").isNull()
    fields = [F.when(valid, F.col(c)).alias(n) for n, c in
              (("stock", "_t_stock"), ("trade_id", "_t_trade_id"), ("price", "_price"),
               ("quantity", "_quantity"), ("trade_type", "_t_trade_type"),
               ("trade_date", "_t_trade_date"), ("trade_time", "_t_trade_time"))]
    # The result also leaves through a one-row generator, so that later filters on the
    # parsed fields are not rewritten into the projections above (the optimizer would
    # otherwise derive constraints for every alias of every term, which grows
    # exponentially with the number of checks).
    return judged.select(*kept, F.inline(F.array(F.struct(*fields, "reject_reason"))))


def sent_trade_date(records: DataFrame, value: str = "msg_value") -> DataFrame:
    """``records`` plus ``trade_date``: the payload's ``trade_date`` when it is a JSON
    string in a readable object, else null.

    Applies no other validation: impossible, unpadded or day-first dates are returned
    as sent, and the rest of the payload may be invalid.
    """
    kept = [F.col(c) for c in records.columns]
    # As in ``parse_payload``, a one-row generator keeps the parse from being repeated.
    docs = records.select(*kept, F.explode(F.array(payload_document(F.col(value)))).alias("_doc"))
    field = docs.select(*kept, F.variant_get("_doc", "$.trade_date", "variant").alias("_v"))
    return field.select(*kept, F.when(F.schema_of_variant("_v") == F.lit("STRING"),
                                      F.try_variant_get("_v", "$", "string")).alias("trade_date"))
