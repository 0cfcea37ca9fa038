"""Parsing, cleaning and validation for the text fields of sale lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.measures import ColumnOrName, as_column, integer_divide

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether the text is neither null nor empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Strip the leading byte order marks that concatenating files leaves on a raw line."""
    return F.ltrim(text, F.lit(BYTE_ORDER_MARK))


def strip_carriage_return(text: ColumnOrName) -> Column:
    """Strip the trailing carriage returns that CRLF line endings leave on a raw line."""
    return F.rtrim(text, F.lit("\r"))


def parse_int32(text: Column) -> Column:
    """Parse optionally signed ASCII digits as an int32; return null if invalid or out of range.

    A cast alone would also accept surrounding spaces and control characters.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def area_type() -> Column:
    """Derive a store's area type by stripping the trailing digits from ``location``."""
    return F.rtrim("location", F.lit("0123456789")).alias("area_type")


def normalise_nfkc(text: ColumnOrName) -> Column:
    """Normalise text to Unicode NFKC and trim surrounding spaces, preserving case.

    Spark has no built-in for this, so it calls the ICU library that Spark ships for collations.
    These calls are slow: apply it to distinct values after an aggregation, not to every row.
    """
    text = as_column(text)
    nfkc = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(True)
    )
    return F.when(text.isNotNull(), F.trim(nfkc))


def clean_location() -> Column:
    """Normalise ``location`` to the canonical store name. As slow as ``normalise_nfkc``."""
    return normalise_nfkc(F.replace("location", F.lit(BYTE_ORDER_MARK)))


def barcode_error(code: ColumnOrName) -> Column:
    """Return the validation error for a JAN barcode, or null if it is valid."""
    code = as_column(code)
    # Leading zeros do not affect the checksum, so 8- and 13-digit codes use the same formula.
    checksum = sum(
        integer_divide(code.try_cast("bigint"), 10**position)
        % 10
        * (3 if position % 2 else 1)
        for position in range(13)
    )
    return (
        F.when(~is_non_empty(code), "missing")
        .when(code.rlike("[^0-9]"), "bad_characters")
        .when(~F.length(code).isin(8, 13), "bad_length")
        .when(checksum % 10 != 0, "bad_check_digit")
    )
