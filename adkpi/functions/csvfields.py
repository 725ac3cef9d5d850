"""Splitting and typing CSV delivery lines with native string functions.

A delivery line holds ten comma-separated fields.  A field is either bare
text, or text in double quotes in which a doubled quote stands for one
quote.  Each line, or record whose quoted text holds line breaks, is split on
its own by Spark's CSV reader (``from_csv``), so a file can be split across
tasks freely.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adkpi.functions.dates import parse_delivery_date
from adkpi.functions.measures import col

# A line is split with Spark's CSV reader into ten text columns; empty
# fields come back NULL.  The number of fields is counted separately: one
# more than the commas outside quoted fields.
_COLUMNS = 10
_SPLIT_SCHEMA = ", ".join(f"f{i} string" for i in range(_COLUMNS))
_SPLIT_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # Line breaks inside quoted text stay as they are.
    "multiLine": "true",
    "lineSep": "\n",
}
# A quoted field: a double quote at the start of a field up to the closing
# quote that ends it; a doubled quote inside stands for one quote.  The
# possessive quantifiers never step back, so fields of any length match
# without recursion.
QUOTED_FIELD_RE = r'(^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|$)'

# Field values read as missing, the default missing-value markers of common
# CSV readers, in their usual order.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

DECIMAL_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
WHOLE_NUMBER_RE = r"^[+-]?\d+(\.0*)?$"
# Largest number up to which a double holds every whole number.
MAX_EXACT = float(2**53)


def split_line(line) -> Column:
    """The line split into a struct of ten text columns f0..f9, unquoted.

    Empty and absent fields are NULL.  Select it as a column of its own
    before taking fields from it, so the line is split once however many
    fields are read.
    """
    return F.from_csv(col(line), _SPLIT_SCHEMA, _SPLIT_OPTIONS)


def field(parts, i: int) -> Column:
    """The i-th field (0-based) of a split line."""
    return col(parts)[f"f{i}"]


def field_count(line) -> Column:
    """Number of fields of a line: commas outside quoted fields, plus one.

    -1 when a field opens a quote that no well-formed quoted field closes.
    """
    bare = F.regexp_replace(col(line), QUOTED_FIELD_RE, "$1")
    commas = F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit("")))
    return F.when(bare.rlike(r'(^|,)"'), F.lit(-1)).otherwise(commas + F.lit(1))


def missing_to_null(value) -> Column:
    """NULL for a missing-value marker, the value itself otherwise."""
    v = col(value)
    return F.when(~v.isin(MISSING_TOKENS), v)


def parse_spend(value) -> Column:
    """A finite decimal number, exponents allowed; NULL for anything else."""
    v = col(value)
    number = v.try_cast("double")
    return F.when(v.rlike(DECIMAL_RE) & (F.abs(number) < float("inf")), number)


def parse_count(value) -> Column:
    """A number without a fraction, as in ``12``, ``12.0`` or ``1.2e1``; NULL for anything else."""
    v = col(value)
    number = v.try_cast("double")
    whole = v.rlike(DECIMAL_RE) & (number == F.floor(number)) & (F.abs(number) <= MAX_EXACT)
    return F.when(v.rlike(WHOLE_NUMBER_RE), F.regexp_replace(v, r"\.0*$", "").try_cast("bigint")).when(
        whole, number.cast("bigint")
    )


def parse_date(value) -> Column:
    return parse_delivery_date(value)
