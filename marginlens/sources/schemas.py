"""Schema definitions for the input tables, export feeds and fact tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DecimalType(18, 2)
COUNT = LongType()
INT = IntegerType()
RATIO = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
BOOLEAN = BooleanType()

Columns = dict[str, DataType]


def to_struct_type(columns: Columns) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SESSIONS: Columns = {
    "session_id": TEXT,
    "user_id": TEXT,
    "session_ts": TIME,
    "device": TEXT,
    "channel": TEXT,
    "campaign_id": TEXT,
}
ORDERS: Columns = {
    "order_id": TEXT,
    "session_id": TEXT,
    "user_id": TEXT,
    "order_ts": TIME,
    "gross_amount": MONEY,
    "discount_amount": MONEY,
    "net_amount": MONEY,
}
ORDER_ITEMS: Columns = {
    "order_id": TEXT,
    "product_id": TEXT,
    "quantity": COUNT,
    "unit_price": MONEY,
}
USER_PROFILE: Columns = {
    "signup_date": DATE,
    "city_tier": TEXT,
    "segment": TEXT,
    "preferred_device": TEXT,
}
USERS: Columns = {"user_id": TEXT, **USER_PROFILE}
PRODUCTS: Columns = {"product_id": TEXT, "cost": MONEY, "category": TEXT, "brand": TEXT}
CAMPAIGNS: Columns = {
    "campaign_id": TEXT,
    "channel": TEXT,
    "campaign_name": TEXT,
    "campaign_type": TEXT,
}
AD_SPEND: Columns = {
    "date": DATE,
    "campaign_id": TEXT,
    "channel": TEXT,
    "spend": MONEY,
    "impressions": COUNT,
    "clicks": COUNT,
    "promo_flag": INT,
}

# `line_no` is a record's position in the export and `loaded_on` is its ingestion date.
TABLES: dict[str, Columns] = {
    "web_sessions": {"line_no": COUNT, **SESSIONS, "loaded_on": DATE},
    "shop_orders": {"line_no": COUNT, **ORDERS, "loaded_on": DATE},
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "shop_users": USERS,
    "campaigns": CAMPAIGNS,
    "ad_spend": AD_SPEND,
    "spend_restatements": {
        "change_no": COUNT,
        **AD_SPEND,
        "is_void": BOOLEAN,
        "loaded_on": DATE,
    },
    "raw_files": {"file_name": TEXT, "feed": TEXT, "body": TEXT},
}


@dataclass(frozen=True)
class Feed:
    """A type of export file and the input table its records map to."""

    name: str
    table: str
    columns: Columns
    id_columns: tuple[str, ...]
    file_format: str = "csv"


FEEDS: dict[str, Feed] = {
    feed.name: feed
    for feed in (
        Feed("sessions", "web_sessions", SESSIONS, ("session_id",)),
        Feed("orders", "shop_orders", ORDERS, ("order_id",)),
        Feed("order_items", "order_items", ORDER_ITEMS, ("order_id",)),
        Feed("users", "shop_users", USERS, ("user_id",)),
        Feed("campaigns", "campaigns", CAMPAIGNS, ("campaign_id",)),
        Feed("ad_spend", "ad_spend", AD_SPEND, ("date", "campaign_id")),
        Feed("products", "products", PRODUCTS, ("product_id",), "json"),
    )
}

ORDER_AMOUNTS: Columns = {
    "gross_amount": MONEY,
    "discount_amount": MONEY,
    "net_amount": MONEY,
    "true_margin": MONEY,
}
ATTRIBUTED_SALES: Columns = {
    "attributed_orders": COUNT,
    "attributed_revenue": MONEY,
    "attributed_margin": MONEY,
}
ATTRIBUTED_METRICS: Columns = {"attributed_sessions": COUNT, **ATTRIBUTED_SALES}

FACTS: dict[str, Columns] = {
    "fact_sessions": {
        **SESSIONS,
        "order_id": TEXT,
        **ORDER_AMOUNTS,
        "purchase_flag": INT,
        **USER_PROFILE,
        "is_new_user": INT,
        "session_date": DATE,
        "discount_rate": RATIO,
    },
    "fact_campaign_daily": {
        **AD_SPEND,
        **ATTRIBUTED_METRICS,
        "roas": RATIO,
        "cpc": RATIO,
        "ctr": RATIO,
        "cvr": RATIO,
        "cac_proxy": RATIO,
    },
    "fact_channel_daily": {
        "date": DATE,
        "channel": TEXT,
        "total_spend": MONEY,
        "total_impressions": COUNT,
        "total_clicks": COUNT,
        **ATTRIBUTED_SALES,
        "day_of_week": INT,
        "week_index": INT,
        "promo_flag": INT,
        "roas": RATIO,
    },
}
