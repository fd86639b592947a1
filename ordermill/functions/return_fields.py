"""Column expressions for parsing and validating returns file names and warranty case fields."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, nullif, regexp_extract

from ordermill.functions.text import WHITESPACE_PATTERN, first_match, to_spark_pattern

# Returns file names contain a quarter, and start with the pending prefix until the goods are received.
QUARTER_PATTERN = "20[0-9]{2}Q[1-4]"
PENDING_PREFIX = "_"

# The two valid serial number formats. Trailing characters are allowed.
SERIAL_PATTERNS = (
    rf"[0-9]{{4}}X*{WHITESPACE_PATTERN}[\p{{L}}\p{{N}}_][0-9]{{5}}",
    r"[0-9]{2}S[0O][0-9]{5}",
)

# Defect classes are short labels; longer values are free text that the rewrite rules did not map to a class.
MAX_DEFECT_CLASS_LENGTH = 10


def return_period(file_name: Column) -> Column:
    return first_match(file_name, QUARTER_PATTERN)


def is_processed(file_name: Column) -> Column:
    return ~file_name.startswith(PENDING_PREFIX)


def defect_tags(defect: Column) -> Column:
    """Extract the text between the first '[' and the last ']' on the same line, or return null."""
    return nullif(regexp_extract(defect, to_spark_pattern(r"\[(.+)\]"), 1), lit(""))


def is_bad_serial(serial: Column) -> Column:
    return serial.isNull() | ~serial.rlike(rf"\A(?:{'|'.join(SERIAL_PATTERNS)})")


def is_defect_class(classified_text: Column) -> Column:
    """Check whether the text is short enough to be a defect class. Returns null for null input."""
    return length(classified_text) <= MAX_DEFECT_CLASS_LENGTH
