"""Parsing landed CSV deliveries.

Deliveries arrive as text lines tagged with their file name, arrival time
and line number (``spend_csv_lines``), or as CSV files in a landing folder
(``read_landing_files`` turns those into the same line form).  Every file is
a CSV of ten positional fields: date, platform, account, campaign, country,
device, spend, clicks, impressions, conversions.  Line 1 is dropped whatever
it holds, since header names are unreliable, and empty lines are skipped.
The column names are imposed by position and no type is inferred.

A file with any invalid value is rejected whole; ``file_report`` tells, per
file, whether it loads and where the first bad value sits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adkpi.functions import csvfields as cf
from adkpi.schema import COUNT_MEASURES, CSV_COLUMNS, DIMENSIONS, LINES_SCHEMA, RAW_SCHEMA
from adkpi.sources import csvfiles

# Names used in bad-field lists, in column order.
CHECKED_FIELDS = ["date", "spend", *COUNT_MEASURES]


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of a landing folder as delivery lines.

    Each line keeps its file name, the file's modification time as arrival
    time and its 1-based line number.  Files may have any size.
    """
    return csvfiles.read_lines(spark, path).select([F.col(f.name).cast(f.dataType) for f in LINES_SCHEMA.fields])


def stream_landing_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream CSV files as they land in a folder, as delivery lines.

    With one file per trigger each micro-batch is exactly one delivery, in
    the order the files land.  Each file is read by one task, so it must fit
    into memory; larger ones are for ``read_landing_files``.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return whole_files_to_lines(reader.text(path, wholetext=True))


def whole_files_to_lines(files: DataFrame) -> DataFrame:
    """One row per whole file (``value``) to one row per line, numbered from 1."""
    text = files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value"),
    )
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    return (
        text.select("file_name", "arrived_at", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line"))
        .select("file_name", "arrived_at", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
        .select([F.col(f.name).cast(f.dataType) for f in LINES_SCHEMA.fields])
    )


def is_data_line(line_no="line_no", line="line"):
    """True for lines that carry data: every line but line 1, empty lines excluded."""
    return (F.col(line_no) > 1) & (F.col(line) != "")


def data_lines(lines: DataFrame) -> DataFrame:
    return lines.where(is_data_line())


def parse_all_lines(lines: DataFrame, filtered: bool = True) -> DataFrame:
    """Split and type every line, keeping the reasons a data line fails.

    Output columns: file_name, arrived_at, line_no, line, is_data, the ten
    typed columns (counts not yet zero-filled), date_text, date_ok and
    bad_fields, the invalid fields in column order ('fields' for a wrong
    field count; always empty on lines that carry no data).  ``filtered``
    says whether rows will be filtered on the parsed values (see below).
    """
    parsed = lines.select(
        "file_name", "arrived_at", "line_no", "line", is_data_line().alias("is_data"),
        cf.split_line("line").alias("_p"), cf.field_count("line").alias("_n"),
    )
    values = [cf.missing_to_null(cf.field("_p", i)).alias(f"_v{i}") for i in range(len(CSV_COLUMNS))]
    date_text = F.coalesce(cf.field("_p", 0), F.lit(""))
    parsed = parsed.select("*", date_text.alias("date_text"), *values)

    idx = {c: i for i, c in enumerate(CSV_COLUMNS)}
    typed = {
        "date": cf.parse_date(F.col("_v0")),
        "spend": cf.parse_spend(F.col(f"_v{idx['spend']}")),
        **{c: cf.parse_count(F.col(f"_v{idx[c]}")) for c in COUNT_MEASURES},
    }
    shape_ok = F.col("_n") == len(CSV_COLUMNS)
    bad = {c: F.col(f"_v{idx[c]}").isNotNull() & typed[c].isNull() for c in CHECKED_FIELDS}
    bad_fields = (
        F.when(~F.col("is_data"), F.array().cast("array<string>"))
        .when(~shape_ok, F.array(F.lit("fields")))
        .otherwise(F.array_compact(F.array(*[F.when(bad[c], F.lit(c)) for c in CHECKED_FIELDS])))
    )
    out = [
        "file_name", "arrived_at", "line_no", "line", "is_data",
        typed["date"].alias("date"),
        *[F.col(f"_v{idx[c]}").alias(c) for c in DIMENSIONS],
        *[typed[c].alias(c) for c in ["spend", *COUNT_MEASURES]],
        "date_text",
        (F.col("_v0").isNull() | typed["date"].isNotNull()).alias("date_ok"),
        bad_fields.alias("bad_fields"),
    ]
    if not filtered:
        return parsed.select(out)
    # One output row per line through a generator: filters on the parsed
    # values then run on those values instead of being rewritten into the
    # parsing expressions, which would split each line again per condition.
    return parsed.select(F.inline(F.array(F.struct(*out))))


def parse_lines(lines: DataFrame) -> DataFrame:
    """parse_all_lines restricted to data lines."""
    return parse_all_lines(lines).where("is_data").drop("is_data")


def file_report(lines: DataFrame) -> DataFrame:
    """Per landed file: size, whether it loads, and its first bad value.

    One row per file_name with arrived_at, lines, data_rows, valid,
    first_bad_line and bad_field.  One aggregation, partial per task, so a
    file's lines need not sit together.
    """
    return report_of_parsed(parse_all_lines(lines, filtered=False))


def report_of_parsed(parsed: DataFrame) -> DataFrame:
    """file_report over lines already parsed by ``parse_all_lines``."""
    is_bad = F.size("bad_fields") > 0
    first_bad = F.min(F.when(is_bad, F.struct(F.col("line_no"), F.col("bad_fields")[0].alias("field"))))
    return (
        parsed.groupBy("file_name")
        .agg(
            F.max("arrived_at").alias("arrived_at"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if("is_data").alias("data_rows"),
            first_bad.alias("_first_bad"),
        )
        .select(
            "file_name", "arrived_at", "lines", "data_rows",
            F.col("_first_bad").isNull().alias("valid"),
            F.col("_first_bad.line_no").cast("int").alias("first_bad_line"),
            F.col("_first_bad.field").alias("bad_field"),
        )
    )


def rejected_file_names(parsed: DataFrame) -> DataFrame:
    """Distinct names of files holding an invalid data line."""
    return parsed.where(F.size("bad_fields") > 0).select("file_name").distinct()


def valid_file_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines of files without any invalid value.

    The rejected file names are a small distinct set, so adaptive execution
    broadcasts them and the lines themselves are never shuffled.
    """
    return parsed.join(rejected_file_names(parsed), "file_name", "left_anti")


def fill_counts(df: DataFrame) -> DataFrame:
    """Missing clicks, impressions and conversions become 0; spend stays NULL."""
    return df.fillna(0, subset=COUNT_MEASURES)


def conform_schema(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The columns to keep, then the ten CSV columns in table order, cast to the stored types."""
    types = {f.name: f.dataType for f in RAW_SCHEMA.fields}
    return df.select(*keep, *[F.col(c).cast(types[c]).alias(c) for c in CSV_COLUMNS])


def typed_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of every valid file, counts zero-filled (the CSV scan).

    Columns: file_name, arrived_at, line_no and the ten CSV columns.  Files
    with any invalid value contribute no row.
    """
    return typed_of_parsed(parse_lines(lines))


def typed_of_parsed(parsed: DataFrame) -> DataFrame:
    """typed_rows over data lines already parsed (``parse_lines`` output)."""
    valid = valid_file_lines(parsed)
    typed = valid.select("file_name", "arrived_at", "line_no", *conform_schema(valid).columns)
    return fill_counts(typed)


def csv_scan(lines: DataFrame) -> DataFrame:
    """Landed lines as typed ad-spend rows keyed by file_name and line_no."""
    return typed_rows(lines).drop("arrived_at")


def normalize_date(lines: DataFrame) -> DataFrame:
    """Date text of every data line, its calendar date and whether it is valid."""
    return parse_lines(lines).select(
        "file_name", "line_no", "date_text", "date", F.col("date_ok").alias("valid")
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Every data line that cannot be loaded, with its invalid fields."""
    return parse_lines(lines).where(F.size("bad_fields") > 0).select(
        "file_name", "line_no", "arrived_at", "line", "bad_fields"
    )
