"""Names, types and fixed vocabularies shared by the trip and text jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns of a raw monthly trip file, as the meters report them.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
    ]
)
RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Indicator vocabularies: output column -> raw code.  Any other code,
# null included, sets every indicator of that code to 0.
VENDOR_CODES = {"vendor__cmt": 1, "vendor__vf": 2}
RATE_CODES = {
    "rate__standard_rate": 1,
    "rate__jfk": 2,
    "rate__newark": 3,
    "rate__now": 4,
    "rate__negotiated": 5,
    "rate__group": 6,
}
PAYMENT_CODES = {
    "payment_type__credit_card": 1,
    "payment_type__cash": 2,
    "payment_type__no_charge": 3,
    "payment_type__dispute": 4,
    "payment_type__unknown": 5,
}

# Monetary columns copied unchanged from the raw record.
AMOUNT_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

# Ordered features used for standardization, PCA and clustering.
CLUSTER_FEATURES = [
    "trip_distance",
    "passenger_count",
    "total_amount",
    "fare_per_passenger",
    "fare_per_distance",
    "fare_per_duration",
    "month",
    "day",
    "hour",
    "duration",
]

# Ordered features of the correlation map.
CORRELATION_FEATURES = [
    "trip_distance",
    "passenger_count",
    "total_amount",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "fare_per_passenger",
    "fare_per_distance",
    "fare_per_duration",
    "month",
    "day",
    "hour",
    "duration",
]

# The 35 columns of the cleaned trip table with their types; stored in
# alphabetical order.
TRIP_TYPES = {
    "airport_fee": T.DoubleType(),
    "congestion_surcharge": T.DoubleType(),
    "day": T.LongType(),
    "do_location": T.LongType(),
    "duration": T.DoubleType(),
    "extra": T.DoubleType(),
    "fare_amount": T.DoubleType(),
    "fare_per_distance": T.DoubleType(),
    "fare_per_duration": T.DoubleType(),
    "fare_per_passenger": T.DoubleType(),
    "hour": T.LongType(),
    "id": T.StringType(),
    "improvement_surcharge": T.DoubleType(),
    "month": T.LongType(),
    "mta_tax": T.DoubleType(),
    "passenger_count": T.LongType(),
    "payment_type__cash": T.LongType(),
    "payment_type__credit_card": T.LongType(),
    "payment_type__dispute": T.LongType(),
    "payment_type__no_charge": T.LongType(),
    "payment_type__unknown": T.LongType(),
    "pu_location": T.LongType(),
    "rate__group": T.LongType(),
    "rate__jfk": T.LongType(),
    "rate__negotiated": T.LongType(),
    "rate__newark": T.LongType(),
    "rate__now": T.LongType(),
    "rate__standard_rate": T.LongType(),
    "store_and_fwd_flag": T.LongType(),
    "tip_amount": T.DoubleType(),
    "tolls_amount": T.DoubleType(),
    "total_amount": T.DoubleType(),
    "trip_distance": T.DoubleType(),
    "vendor__cmt": T.LongType(),
    "vendor__vf": T.LongType(),
}
TRIP_COLUMNS = sorted(TRIP_TYPES)

# White space for tokenizing text and trimming count lines: the characters
# Python's str.split() treats as white space.  TAB LF VT FF CR, the
# information separators U+001C-U+001F, SPACE, NEL U+0085, NBSP U+00A0,
# OGHAM SPACE U+1680, U+2000-U+200A, LINE SEP U+2028, PARA SEP U+2029,
# NNBSP U+202F, MMSP U+205F and IDEOGRAPHIC SPACE U+3000.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000"
)
