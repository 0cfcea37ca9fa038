"""Schemas for the POS export format and the retail chain's tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# The comma-separated fields of an export line, in file order. Amounts are in whole yen, and codes
# are strings to preserve leading zeros.
EXPORT_FIELDS = StructType(
    _fields(
        location=StringType(),
        receipt_id=StringType(),
        year=IntegerType(),
        month=IntegerType(),
        day=IntegerType(),
        weekday=IntegerType(),
        holiday_flag=StringType(),
        hour=IntegerType(),
        minute=IntegerType(),
        second=IntegerType(),
        buyer_sex=StringType(),
        buyer_age=StringType(),
        item_name=StringType(),
        jan_code=StringType(),
        unit_price=LongType(),
        quantity=LongType(),
        line_total=LongType(),
        maker=StringType(),
        category_code=StringType(),
        category_name=StringType(),
    )
)

# A single line item on a receipt.
SALE_LINE = StructType([*EXPORT_FIELDS, *_fields(sale_date=DateType())])
SALE_COLUMNS = tuple(SALE_LINE.names)

# The key is composite because receipt IDs reset daily in each store.
RECEIPT_KEY = ("location", "sale_date", "receipt_id")

TABLES = {
    "export_lines": StructType(
        _fields(
            file_name=StringType(),
            line_no=LongType(),
            delivered_at=TimestampNTZType(),
            line_text=StringType(),
        )
    ),
    "receipt_lines": StructType(
        [
            *_fields(line_id=LongType()),
            *SALE_LINE,
            *_fields(received_at=TimestampNTZType()),
        ]
    ),
    "line_corrections": StructType(
        [
            *_fields(
                correction_id=LongType(),
                line_id=LongType(),
                corrected_at=TimestampNTZType(),
                is_void=BooleanType(),
            ),
            *SALE_LINE,
        ]
    ),
    "category_sets": StructType(
        _fields(set_name=StringType(), category_name=StringType())
    ),
    "location_labels": StructType(_fields(location=StringType(), label=StringType())),
    "holiday_dates": StructType(
        _fields(holiday_date=DateType(), holiday_name=StringType())
    ),
    "shelf_weeks": StructType(
        _fields(
            entry_id=LongType(),
            location=StringType(),
            week_start=DateType(),
            jan_code=StringType(),
            category_name=StringType(),
            unit_price=LongType(),
            quantity=LongType(),
        )
    ),
}
