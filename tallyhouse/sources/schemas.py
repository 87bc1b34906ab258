"""Explicit schemas for all tables. Schemas are never inferred, and no keys are enforced."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = ShortType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
PRICE = DecimalType(10, 2)
DATE = DateType()
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schemas for the nine shop tables. Column order matches the export files, and the
# misspelling "lenght" comes from their headers.
SHOP_SCHEMAS = {
    "geolocation": schema_of(
        geolocation_zip_code_prefix=TEXT,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "customers": schema_of(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "sellers": schema_of(
        seller_id=TEXT, seller_zip_code_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
    ),
    "products": schema_of(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INT,
        product_description_lenght=INT,
        product_photos_qty=INT,
        product_weight_g=INT,
        product_length_cm=INT,
        product_height_cm=INT,
        product_width_cm=INT,
    ),
    "product_category_translation": schema_of(
        product_category_name=TEXT, product_category_name_english=TEXT
    ),
    "shop_orders": schema_of(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIME,
        order_approved_at=TIME,
        order_delivered_carrier_date=TIME,
        order_delivered_customer_date=TIME,
        order_estimated_delivery_date=TIME,
    ),
    "order_items": schema_of(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=PRICE,
        freight_value=PRICE,
    ),
    "order_payments": schema_of(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=PRICE,
    ),
    "order_reviews": schema_of(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIME,
        review_answer_timestamp=TIME,
    ),
}

# Export files stored as a table: one row per physical line, where line 1 is the header.
CSV_LINES_SCHEMA = schema_of(file_id=LONG, target=TEXT, line_no=LONG, line_text=TEXT)

EVENTS_SCHEMA = schema_of(int_col=LONG, uuid_col=TEXT, dt_col=TIME, str_col=TEXT)
EVENT_FEED_SCHEMA = StructType([StructField("batch_id", LONG), *EVENTS_SCHEMA])

PERSONS_SCHEMA = schema_of(
    id=LONG, region=TEXT, date_birth=DATE, gender=FLAG, is_marital=FLAG, dt_create=TIME
)

QUERY_LOG_SCHEMA = schema_of(
    query_id=LONG,
    query_text=TEXT,
    entry_type=TEXT,
    event_time=TIME,
    query_duration_ms=LONG,
    memory_usage=LONG,
    read_rows=LONG,
    read_bytes=LONG,
    query_name=TEXT,
    layout=TEXT,
)

# Spark event logs stored as a table: one row per physical line.
RUN_LOG_LINES_SCHEMA = schema_of(log_id=LONG, line_no=LONG, line_text=TEXT)

DOCUMENTS_SCHEMA = schema_of(doc_id=LONG, text=TEXT)

TABLE_SCHEMAS = {
    **SHOP_SCHEMAS,
    "csv_lines": CSV_LINES_SCHEMA,
    "event_feed": EVENT_FEED_SCHEMA,
    "person_data": PERSONS_SCHEMA,
    "query_log": QUERY_LOG_SCHEMA,
    "run_log_lines": RUN_LOG_LINES_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}
