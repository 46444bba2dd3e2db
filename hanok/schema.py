"""Schemas and column lists of the sale records and the tables around them."""

from pyspark.sql import types as T

# The 11 fields of one feed record, in feed order.
RAW_FIELDS = (
    "RCPT_YR",
    "CGG_NM",
    "BLDG_NM",
    "CTRT_DAY",
    "THING_AMT",
    "ARCH_AREA",
    "LAND_AREA",
    "FLR",
    "ARCH_YR",
    "BLDG_USG",
    "DCLR_SE",
)

# Fields typed by the lenient integer rule, the 32-bit float rule, and the date rule.
INT_FIELDS = ("RCPT_YR", "THING_AMT", "FLR")
FLOAT_FIELDS = ("ARCH_AREA", "LAND_AREA")
DATE_FIELDS = ("CTRT_DAY",)
# Fields whose typing can fail, in feed order; ARCH_YR is checked by the integer rule.
CHECKED_FIELDS = ("RCPT_YR", "CTRT_DAY", "THING_AMT", "ARCH_AREA", "LAND_AREA", "FLR", "ARCH_YR")

# The feed's service name, which is also the top-level key of a JSON envelope
# and the root element of an XML page.
SERVICE = "tbLnOpendataRtmsV"

RAW_RECORD = T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_FIELDS])

# A JSON feed page: {"tbLnOpendataRtmsV": {"row": [record, ...]}}; other keys are ignored.
JSON_ENVELOPE = T.StructType(
    [
        T.StructField(
            SERVICE,
            T.StructType([T.StructField("row", T.ArrayType(RAW_RECORD, True), True)]),
            True,
        )
    ]
)

# An XML feed page; its root element is the record the parser sees.
XML_PAGE = T.StructType([T.StructField("row", T.ArrayType(RAW_RECORD, True), True)])

_TYPED = {
    "RCPT_YR": T.IntegerType(),
    "CTRT_DAY": T.DateType(),
    "THING_AMT": T.IntegerType(),
    "ARCH_AREA": T.FloatType(),
    "LAND_AREA": T.FloatType(),
    "FLR": T.IntegerType(),
}

# A typed (cleaned) transaction: row_id plus the 11 fields, six of them typed.
CLEAN_RECORD = T.StructType(
    [T.StructField("row_id", T.LongType(), True)]
    + [T.StructField(f, _TYPED.get(f, T.StringType()), True) for f in RAW_FIELDS]
)

CLEAN_COLUMNS = tuple(CLEAN_RECORD.fieldNames())

# One published prediction, as the model job writes it.
PREDICTION_RECORD = T.StructType(
    [
        T.StructField("RCPT_YR", T.IntegerType(), True),
        T.StructField("BLDG_NM", T.StringType(), True),
        T.StructField("CTRT_DAY", T.StringType(), True),
        T.StructField("THING_AMT", T.IntegerType(), True),
        T.StructField("prediction", T.DoubleType(), True),
        T.StructField("BLDG_USG", T.StringType(), True),
    ]
)
PREDICTION_FIELDS = tuple(PREDICTION_RECORD.fieldNames())

# Model inputs, in the order of the feature vector.
FEATURES = ("ARCH_AREA", "FLR", "ARCH_YR")
LABEL = "THING_AMT"
