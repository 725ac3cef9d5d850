"""Column names and schemas shared by every job."""

from pyspark.sql import types as T

# Business key of a spend row: the grain of the daily fact table.
DIMENSIONS = ["platform", "account", "campaign", "country", "device"]
BUSINESS_KEY = ["date", *DIMENSIONS]

MEASURES = ["spend", "clicks", "impressions", "conversions"]
COUNT_MEASURES = ["clicks", "impressions", "conversions"]

# The ten positional columns of a delivery file, in file order.
CSV_COLUMNS = [*BUSINESS_KEY, *MEASURES]

LINEAGE = ["load_date", "source_file_name"]
RAW_COLUMNS = [*CSV_COLUMNS, *LINEAGE]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        *[T.StructField(c, T.StringType()) for c in DIMENSIONS],
        T.StructField("spend", T.DoubleType()),
        *[T.StructField(c, T.LongType()) for c in COUNT_MEASURES],
        T.StructField("load_date", T.TimestampType()),
        T.StructField("source_file_name", T.StringType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
    ]
)

QUESTIONS_SCHEMA = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("question", T.StringType()),
    ]
)

# Value of one conversion, used to derive revenue.
REVENUE_PER_CONVERSION = 100.0
