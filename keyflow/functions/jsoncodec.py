"""Strict JSON decoding and canonical JSON encoding of log values.

Values are parsed once into Spark's VARIANT type, which keeps each JSON
token's type (string, integer, decimal, object, array, null). That lets the
decoders be as strict as a typed object mapper: a value is accepted only if
it is one JSON object, has no unknown fields, and every field has an allowed
type and form. Everything runs as built-in expressions inside whole-stage
the JVM; no Python touches a row. A decoder binds the parsed value, each field
and each list item to a lambda variable, so each of them is read once.

Each ``decode_*`` function returns the input rows with the decoded fields and
a ``reason`` column: null when the value is accepted, otherwise a short label
for the first check that failed. ``accepted``/``rejected`` split on it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.timefn import iso_local_text
from keyflow.schemas import AMOUNT, ORDER_TYPES

# Allowed field names of each record, in the order the producers write them.
ORDER_KEYS = ["orderId", "locationId", "finalAmount", "orderType", "orderLineItems", "orderedDateTime"]
LINE_ITEM_KEYS = ["item", "count", "amount"]
GREETING_KEYS = ["message", "timeStamp"]
STORE_KEYS = ["locationId", "address", "contactNum"]
ADDRESS_KEYS = ["addressLine1", "addressLine2", "city", "state", "zip"]

#: An order as the producers write it. The time stays text, which may have more digits than a timestamp.
ORDER_AS_WRITTEN = (
    "orderId int, locationId string, finalAmount decimal(18,2), orderType string, "
    "orderLineItems array<struct<item:string,count:int,amount:decimal(18,2)>>, orderedDateTime string"
)

# Text forms accepted where the mapper would coerce a JSON string.
ISO_LOCAL_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"
INTEGER_TEXT = r"^[+-]?\d+$"
NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

_INT_KIND = "BIGINT"


# ---------------------------------------------------------------------------
# Field readers. A field is described by three columns computed once per row:
# its VARIANT value ``v`` (SQL NULL when the key is absent), its JSON type
# ``k`` (from ``schema_of_variant``) and its text ``t``. Decoding happens in
# stages so that these are not recomputed in every branch that uses them.


def _object(v: Column) -> Column:
    """The JSON object as map<string, variant>, or null if not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def _only_keys(obj: Column, allowed: list[str]) -> Column:
    return F.size(F.array_except(F.map_keys(obj), F.array(*[F.lit(k) for k in allowed]))) == 0


def _describe(fv: Column) -> Column:
    return F.struct(fv.alias("v"), F.schema_of_variant(fv).alias("k"), F.try_variant_get(fv, "$", "string").alias("t"))


def _absent_or_null(f: Column) -> Column:
    return f["v"].isNull() | F.is_variant_null(f["v"])


def _string(f: Column) -> tuple[Column, Column]:
    """(value, ok): a JSON string, or null."""
    return F.when(f["k"] == "STRING", f["t"]), _absent_or_null(f) | (f["k"] == "STRING")


def _integer(f: Column) -> tuple[Column, Column]:
    """(value, ok): a JSON integer or integer string within int range, or null."""
    value = (
        F.when((f["k"] == _INT_KIND), F.try_variant_get(f["v"], "$", "int"))
        .when((f["k"] == "STRING") & f["t"].rlike(INTEGER_TEXT), f["t"].try_cast("int"))
    )
    return value, _absent_or_null(f) | value.isNotNull()


def _amount(f: Column) -> tuple[Column, Column]:
    """(value, ok): a JSON number or numeric string, rounded half up to two
    decimals, or null."""
    value = (
        F.when(f["k"].isin(_INT_KIND, "DOUBLE") | f["k"].startswith("DECIMAL"), F.try_variant_get(f["v"], "$", "decimal(18,2)"))
        .when((f["k"] == "STRING") & f["t"].rlike(NUMBER_TEXT), f["t"].try_cast(AMOUNT))
    )
    return value, _absent_or_null(f) | value.isNotNull()


def _iso_time(text: Column) -> Column:
    return F.when(text.rlike(ISO_LOCAL_DATE_TIME), text.try_cast("timestamp_ntz"))


def _iso_local(f: Column) -> tuple[Column, Column]:
    """(value, ok): an ISO local date-time string (up to 9 fraction digits,
    truncated to microseconds), or null."""
    value = F.when(f["k"] == "STRING", _iso_time(f["t"]))
    return value, _absent_or_null(f) | value.isNotNull()


def _local_date_time(f: Column) -> tuple[Column, Column]:
    """(value, ok): an ISO string or an array
    ``[year, month, day, hour, minute, second(, nanos)]`` of integers."""
    iso, _ = _iso_local(f)
    fv = f["v"]
    is_array = f["k"].startswith("ARRAY")
    parts = F.when(is_array, F.try_variant_get(fv, "$", "array<variant>"))
    ints = F.when(is_array, F.try_variant_get(fv, "$", "array<bigint>"))
    n = F.size(parts)
    array_ok = (
        parts.isNotNull()
        & ((n == 6) | (n == 7))
        & F.forall(parts, lambda e: F.schema_of_variant(e) == _INT_KIND)
    )
    second = F.element_at(ints, 6)
    nanos = F.when(n == 7, F.element_at(ints, 7)).otherwise(F.lit(0))
    fields_ok = second.between(0, 59) & nanos.between(0, 999_999_999)
    secs = (second.cast("decimal(18,6)") + (F.floor(nanos / 1000).cast("decimal(18,6)") / F.lit(1_000_000))).cast(
        "decimal(8,6)"
    )
    from_array = F.when(
        array_ok & fields_ok,
        F.try_make_timestamp_ntz(
            F.element_at(ints, 1).try_cast("int"),
            F.element_at(ints, 2).try_cast("int"),
            F.element_at(ints, 3).try_cast("int"),
            F.element_at(ints, 4).try_cast("int"),
            F.element_at(ints, 5).try_cast("int"),
            secs,
        ),
    )
    value = F.coalesce(iso, from_array)
    return value, _absent_or_null(f) | value.isNotNull()


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _fields(obj: Column, keys: list[str]) -> Column:
    """The described fields. Of lists and objects only the value is kept: their
    type would have to be gathered from all that is in them."""
    nested = {"orderLineItems", "address"}
    return F.struct(*[(F.struct(obj[k].alias("v")) if k in nested else _describe(obj[k])).alias(k) for k in keys])


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Label of the first failed check, or null when all pass."""
    out = None
    for ok, label in checks:
        cond = ~F.coalesce(ok, F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(None).cast("string"))


def _parsed(value: Column) -> Column:
    """The value as VARIANT; null unless the whole text is one JSON value.

    The parser ignores what follows the first value. The text is therefore
    parsed as the first of two list items, the other being the text's own hash:
    a text that closes the list early cannot name its own hash.
    """
    mark = F.xxhash64(value)
    both = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]")))

    def first(v: Column) -> Column:
        two = (F.try_variant_get(v, "$[1]", "bigint") == mark) & F.try_variant_get(v, "$[2]", "variant").isNull()
        return F.when(two, F.try_variant_get(v, "$[0]", "variant"))

    return _let(both, first)


def _decoded(log: DataFrame, keys: list[str], body: Callable[[Column, Column], list[Column]],
             shortcut: Callable[[Column], Column] | None = None) -> DataFrame:
    """Add the columns that ``body`` makes of the object and its fields.

    They come out of a generator, so that a filter on them never makes Spark
    decode a value again. ``shortcut`` is given the list of the one decoded row
    and may return a cheaper list for values where both are equal.
    """

    def row(obj: Column) -> Column:
        return _let(_fields(obj, keys), lambda f: F.struct(*body(obj, f)))

    objects = F.array(_object(_parsed(F.col("value"))))
    rows = F.transform(objects, row)
    return log.select("*", F.inline(shortcut(rows) if shortcut else rows))


def _reason(checks: list[tuple[Column, str]]) -> Column:
    return F.when(F.col("value").isNotNull(), _first_failure(checks)).alias("reason")


# ---------------------------------------------------------------------------
# Orders


def _line_item(e: Column) -> Column:
    """``(item, ok)`` of one list item."""

    def read(obj: Column) -> Column:
        def typed(f: Column) -> Column:
            item, item_ok = _string(f["item"])
            count, count_ok = _integer(f["count"])
            amount, amount_ok = _amount(f["amount"])
            ok = obj.isNotNull() & _only_keys(obj, LINE_ITEM_KEYS) & item_ok & count_ok & amount_ok
            return F.struct(F.struct(item.alias("item"), count.alias("count"), amount.alias("amount")).alias("item"), ok.alias("ok"))

        return _let(_fields(obj, LINE_ITEM_KEYS), typed)

    return _let(_object(e), read)


def _as_written(order: Column, ordered_at: Column) -> Column:
    """Whether the value is, to the letter, what the producers write for the valid
    ``order``. Then the order is all that the value says."""
    time, items = order["orderedDateTime"], order["orderLineItems"]
    return (
        order["finalAmount"].isNotNull()
        & order["orderType"].isin(ORDER_TYPES)
        & (time.isNull() | ordered_at.isNotNull())
        & (items.isNull() | F.forall(items, lambda x: x.isNotNull()))
        & (F.to_json(order, {"ignoreNullFields": "false"}) == F.col("value"))
    )


def _written_orders(rows: Column) -> Column:
    """``rows``, without reading the value field by field where it is an order as
    the producers write it. Most are, and checking that costs far less."""

    def timed(order: Column) -> Column:
        def row(at: Column) -> Column:
            checked = F.struct(F.lit(None).cast("string").alias("reason"), order["orderLineItems"].alias("line_items"))
            fields = F.struct(
                checked.alias("checked"), order["orderId"].alias("order_id"), order["locationId"].alias("location_id"),
                order["finalAmount"].alias("final_amount"), order["orderType"].alias("order_type"), at.alias("ordered_at"),
            )
            return F.when(_as_written(order, at), F.array(fields)).otherwise(rows)

        return _let(_iso_time(order["orderedDateTime"]), row)

    return _let(F.from_json("value", ORDER_AS_WRITTEN), timed)


def decode_orders(log: DataFrame, relaxed: bool = False) -> DataFrame:
    """Strictly decode order values.

    Accepted: one JSON object with keys among :data:`ORDER_KEYS` (missing
    keys give null); ``orderId`` an integer or integer string;
    ``finalAmount`` a number or numeric string, rounded half up to two
    decimals, never null; ``orderType`` exactly ``GENERAL`` or
    ``RESTAURANT``; ``orderLineItems`` null or a list of objects with
    ``item``, ``count``, ``amount`` (amount may be null); ``orderedDateTime``
    null or an ISO local date-time. Strings are kept exactly as written.
    Rows with a null value (deletes) are not decoded and get reason null
    with null fields; callers skip them.

    With ``relaxed``, further keys of the object are ignored and ``orderType``
    may be in any ASCII case.
    """

    def fields(obj: Column, f: Column) -> list[Column]:
        order_id, order_id_ok = _integer(f["orderId"])
        location, location_ok = _string(f["locationId"])
        amount, amount_ok = _amount(f["finalAmount"])
        order_type, _ = _string(f["orderType"])
        if relaxed:
            order_type = F.when(order_type.rlike("^(?i:general|restaurant)\\z"), F.upper(order_type))
        ordered_at, ordered_at_ok = _iso_local(f["orderedDateTime"])
        lines = f["orderLineItems"]
        items = F.transform(F.try_variant_get(lines["v"], "$", "array<variant>"), _line_item)

        def with_items(items: Column) -> Column:
            lines_ok = _absent_or_null(lines) | (items.isNotNull() & F.forall(items, lambda x: x["ok"]))
            reason = _reason(
                [
                    (obj.isNotNull(), "not a JSON object"),
                    (F.lit(True) if relaxed else _only_keys(obj, ORDER_KEYS), "unknown field"),
                    (order_id_ok, "invalid orderId"),
                    (location_ok, "invalid locationId"),
                    (~_absent_or_null(f["finalAmount"]), "null finalAmount"),
                    (amount_ok, "invalid finalAmount"),
                    (order_type.isin("GENERAL", "RESTAURANT"), "unknown orderType"),
                    (lines_ok, "invalid orderLineItems"),
                    (ordered_at_ok, "invalid orderedDateTime"),
                ]
            )
            return F.struct(reason, F.transform(items, lambda x: x["item"]).alias("line_items"))

        return [
            _let(items, with_items).alias("checked"),
            order_id.alias("order_id"),
            location.alias("location_id"),
            amount.alias("final_amount"),
            order_type.alias("order_type"),
            ordered_at.alias("ordered_at"),
        ]

    decoded = _decoded(log, ORDER_KEYS, fields, _written_orders)
    names = ["order_id", "location_id", "final_amount", "order_type"]
    return decoded.select(*log.columns, "checked.reason", *names, "checked.line_items", "ordered_at")


# ---------------------------------------------------------------------------
# Greetings


def decode_greetings(log: DataFrame) -> DataFrame:
    """Strictly decode greeting values: one JSON object with keys among
    ``message`` (string or null) and ``timeStamp`` (null, ISO local
    date-time text, or a date-time array)."""

    def fields(obj: Column, f: Column) -> list[Column]:
        message, message_ok = _string(f["message"])
        time_stamp, time_ok = _local_date_time(f["timeStamp"])
        reason = _reason(
            [
                (obj.isNotNull(), "not a JSON object"),
                (_only_keys(obj, GREETING_KEYS), "unknown field"),
                (message_ok, "invalid message"),
                (time_ok, "invalid timeStamp"),
            ]
        )
        return [reason, message.alias("message"), time_stamp.alias("time_stamp")]

    return _decoded(log, GREETING_KEYS, fields)


# ---------------------------------------------------------------------------
# Stores


def decode_stores(log: DataFrame) -> DataFrame:
    """Decode store values: one JSON object with keys among ``locationId``,
    ``address`` (an object with address lines, city, state and zip) and
    ``contactNum``, all strings or null. Output fields use the store column
    names of :data:`keyflow.schemas.STORE_FIELDS`."""
    names = ["address_line1", "address_line2", "city", "state", "zip"]

    def fields(obj: Column, f: Column) -> list[Column]:
        def with_address(address: Column) -> Column:
            parts = [_string(_describe(address[k])) for k in ADDRESS_KEYS]
            ok = _absent_or_null(f["address"]) | (address.isNotNull() & _only_keys(address, ADDRESS_KEYS))
            all_ok = _string(f["locationId"])[1] & _string(f["contactNum"])[1]
            for _, part_ok in parts:
                all_ok = all_ok & part_ok
            reason = _reason(
                [
                    (obj.isNotNull(), "not a JSON object"),
                    (_only_keys(obj, STORE_KEYS), "unknown field"),
                    (ok, "invalid address"),
                    (all_ok, "invalid field"),
                ]
            )
            return F.struct(reason, *[part.alias(name) for name, (part, _) in zip(names, parts)])

        return [_let(_object(f["address"]["v"]), with_address).alias("store"), _string(f["contactNum"])[0].alias("contact_num")]

    return _decoded(log, STORE_KEYS, fields).select(*log.columns, "store.*", "contact_num")


def accepted(decoded: DataFrame) -> DataFrame:
    """Rows whose non-null value decoded."""
    return decoded.where(F.col("value").isNotNull() & F.col("reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    """Rows whose non-null value failed to decode."""
    return decoded.where(F.col("value").isNotNull() & F.col("reason").isNotNull())


# ---------------------------------------------------------------------------
# Encoders


def encode_order(
    order_id: Column, location_id: Column, final_amount: Column, order_type: Column,
    line_items: Column, ordered_at: Column,
) -> Column:
    """Canonical order JSON: no white space, producer key order, decimals
    with two fraction digits, nulls written as null."""
    return F.to_json(
        F.struct(
            order_id.alias("orderId"),
            location_id.alias("locationId"),
            final_amount.cast(AMOUNT).alias("finalAmount"),
            order_type.alias("orderType"),
            line_items.alias("orderLineItems"),
            iso_local_text(ordered_at).alias("orderedDateTime"),
        ),
        {"ignoreNullFields": "false"},
    )


def encode_greeting(message: Column, time_stamp: Column) -> Column:
    """Greeting JSON with ``message`` then ``timeStamp`` as ISO text."""
    return F.to_json(
        F.struct(message.alias("message"), iso_local_text(time_stamp).alias("timeStamp")),
        {"ignoreNullFields": "false"},
    )
