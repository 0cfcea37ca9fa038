"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, returning an empty array for null."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text."""
    return F.size(words(text)).cast("bigint")


def extract_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without user, port or leading ``www.``, or null if absent."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return F.nullif(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates each occurrence of an expression in a lambda for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pack_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct, then add ``working_columns`` without clashes."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working_columns.items())
    )


def unpack_columns(packed_df: DataFrame, *added_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_columns``, replacing any of the same name."""
    passthrough_columns = (
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in added_columns
    )
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *added_columns
    )
