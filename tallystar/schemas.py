"""Explicit schemas for the partner programme's tables. Reads never use schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)
PERCENT = DecimalType(22, 1)
RATE = DecimalType(22, 2)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the given nullable columns."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def drop_fields(base_schema: StructType, *names: str) -> StructType:
    """Return `base_schema` without the named fields."""
    return StructType([field for field in base_schema if field.name not in names])


# Columns of the source export, in file order.
FEED_COLUMNS = (
    "row_id",
    "partner_id",
    "partner_name",
    "partner_type",
    "click_date",
    "clicks",
    "conversions",
    "revenue",
    "commission_paid",
    "campaign",
    "device_type",
    "region",
)
MEASURES = ("clicks", "conversions", "revenue", "commission_paid")
FACT_GRAIN = ("partner_id", "campaign_id", "click_date", "device_type", "region")

FEED = schema(**dict.fromkeys(FEED_COLUMNS, TEXT))
ENVELOPE = schema(update_id=BIGINT, load_id=BIGINT, sent_at=TIMESTAMP)
FEED_UPDATES = schema(ENVELOPE, FEED)
FEED_FILES = schema(file_id=BIGINT, file_name=TEXT, received_at=TIMESTAMP, content=TEXT)
CLEAN = schema(
    source_row_id=BIGINT,
    partner_id=TEXT,
    partner_name=TEXT,
    partner_type=TEXT,
    campaign=TEXT,
    click_date=DATE,
    clicks=BIGINT,
    conversions=BIGINT,
    revenue=MONEY,
    commission_paid=MONEY,
    device_type=TEXT,
    region=TEXT,
)
CLEAN_UPDATES = schema(ENVELOPE, CLEAN)
DIM_PARTNER = schema(partner_id=TEXT, partner_name=TEXT, partner_type=TEXT)
DIM_CAMPAIGN = schema(campaign_id=BIGINT, campaign_name=TEXT)
FACT = schema(
    fact_id=BIGINT,
    source_row_id=BIGINT,
    partner_id=TEXT,
    campaign_id=BIGINT,
    click_date=DATE,
    clicks=BIGINT,
    conversions=BIGINT,
    revenue=MONEY,
    commission_paid=MONEY,
    device_type=TEXT,
    region=TEXT,
    loaded_at=TIMESTAMP,
)
FACT_EXTRACT = drop_fields(FACT, "fact_id", "loaded_at")
QUARANTINE = schema(
    source_row_id=BIGINT,
    quarantine_reason=TEXT,
    raw_data=TEXT,
    quarantined_at=TIMESTAMP,
)
REVENUE_HISTORY = schema(DIM_PARTNER, month=DATE, monthly_revenue=MONEY_TOTAL)
RETENTION_SPEND = schema(
    spend_id=BIGINT,
    partner_id=TEXT,
    quarter=DATE,
    **dict.fromkeys(
        ("spend", "stake", "usual_commission", "revenue_kept"), MONEY_TOTAL
    ),
)
