"""Declared schemas: the log envelope and the typed records decoded from it."""

from pyspark.sql import types as T

#: Envelope of every raw topic log, as a consumer receives it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

#: Columns that identify one record of a log.
RECORD_ID = ["topic", "partition", "offset"]

AMOUNT = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)

LINE_ITEM = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("amount", AMOUNT),
    ]
)

#: Typed order rows produced by strict decoding.
ORDER = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("order_id", T.IntegerType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("final_amount", AMOUNT),
        T.StructField("order_type", T.StringType()),
        T.StructField("line_items", T.ArrayType(LINE_ITEM)),
        T.StructField("ordered_at", T.TimestampNTZType()),
    ]
)

#: Decoded store fields, in output order.
STORE_FIELDS = ["address_line1", "address_line2", "city", "state", "zip", "contact_num"]

#: Order types known to the order jobs, in routing order.
ORDER_TYPES = ["GENERAL", "RESTAURANT"]
