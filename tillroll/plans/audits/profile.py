"""Exact, single-scan profiling of string, integer and date columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField

from tillroll.functions.measures import sum_where


def profile_columns(df: DataFrame) -> DataFrame:
    """Return null, empty and distinct counts, min, max and maximum string length for each column.

    The input is unpivoted and counted by column and value in one aggregation. Only each task's
    distinct values are shuffled, and they are partitioned by value rather than by column alone.
    """
    fields = df.schema.fields
    field_names = F.lit([field.name for field in fields])
    stack_args = [
        expr
        for index, field in enumerate(fields)
        for expr in _encode_column(index, field)
    ]
    unpivoted = df.select(
        F.stack(F.lit(len(fields)), *stack_args).alias("field", "text", "number")
    )
    # Add a zero count for every column so that an empty table still produces a profile.
    zero_counts = df.sparkSession.range(len(fields), numPartitions=1).select(
        F.col("id").cast("int").alias("field"), F.lit(0).alias("count")
    )
    date_indices = [
        index for index, field in enumerate(fields) if field.dataType == DateType()
    ]

    def format_value(text: Column, number: Column) -> Column:
        date = F.when(
            F.col("field").isin(date_indices), F.date_from_unix_date(number.cast("int"))
        )
        return F.coalesce(text, date.cast("string"), number.cast("string"))

    is_null = F.col("text").isNull() & F.col("number").isNull()
    return (
        unpivoted.groupBy("field", "text", "number")
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("field", F.get(field_names, F.col("field")).alias("field_name"))
        .agg(
            sum_where(is_null, "count").alias("null_rows"),
            sum_where(F.col("text") == "", "count").alias("empty_rows"),
            F.count_if(~is_null).alias("distinct_values"),
            format_value(F.min("text"), F.min("number")).alias("min_value"),
            format_value(F.max("text"), F.max("number")).alias("max_value"),
            F.max(F.length("text")).alias("max_length"),
        )
        .drop("field")
    )


def _encode_column(index: int, field: StructField) -> tuple[Column, Column, Column]:
    """Encode a column as (index, text, number), mapping non-strings to order-preserving bigints."""
    value, null = F.col(field.name), F.lit(None)
    if field.dataType == StringType():
        return F.lit(index), value, null.cast("bigint")
    number = F.unix_date(value) if field.dataType == DateType() else value
    return F.lit(index), null.cast("string"), number.cast("bigint")
