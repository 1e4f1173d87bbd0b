"""Column layouts of the landing rows, bronze and the gold star schema."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Landing rows as bound by header name: every field as the file wrote it,
# plus the landing file each row came from.
ORDER_LINE_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_date", StringType()),
        StructField("customer_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("sales", DoubleType()),
        StructField("quantity", IntegerType()),
        StructField("profit", DoubleType()),
        StructField("discount", DoubleType()),
        StructField("shipping_cost", DoubleType()),
        StructField("category", StringType()),
        StructField("sub_category", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("country", StringType()),
        StructField("region", StringType()),
        StructField("segment", StringType()),
        StructField("order_priority", StringType()),
        StructField("ship_mode", StringType()),
        StructField("year", IntegerType()),
        StructField("market", StringType()),
        StructField("batch_id", LongType()),
        StructField("arrival_time", StringType()),
        StructField("customer_group", StringType()),
        StructField("event_time", StringType()),
        StructField("file_name", StringType()),
    ]
)
ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINE_SCHEMA.fields]

# Bronze keeps the landing columns, with the order date and arrival time typed.
BRONZE_SCHEMA = StructType(
    [
        StructField(f.name, DateType())
        if f.name == "order_date"
        else StructField(f.name, TimestampType())
        if f.name == "arrival_time"
        else f
        for f in ORDER_LINE_SCHEMA.fields
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# Header names of a landing file in the declared layout, in file order.
DECLARED_HEADER = [
    "Order.ID",
    "Order.Date",
    "Customer.ID",
    "Customer.Name",
    "Product.ID",
    "Product.Name",
    "Sales",
    "Quantity",
    "Profit",
    "Discount",
    "Shipping.Cost",
    "Category",
    "Sub.Category",
    "City",
    "State",
    "Country",
    "Region",
    "Segment",
    "Order.Priority",
    "Ship.Mode",
    "Year",
    "Market",
    "batch_id",
    "arrival_time",
    "simulated_customer_group",
    "event_time",
]

# Normalised header names that every landing file must carry.
REQUIRED_COLUMNS = [
    "order_id",
    "order_date",
    "customer_id",
    "customer_name",
    "product_id",
    "product_name",
    "sales",
    "quantity",
    "profit",
    "discount",
    "shipping_cost",
    "category",
    "sub_category",
    "city",
    "state",
    "country",
    "region",
    "segment",
    "order_priority",
    "ship_mode",
    "year",
    "market",
]

# The feed names the customer-group column this way in its headers.
HEADER_RENAMES = {"simulated_customer_group": "customer_group"}

MEASURE_COLUMNS = ["sales", "quantity", "profit", "discount", "shipping_cost"]

DIM_DATE_SCHEMA = StructType(
    [
        StructField("date_key", IntegerType()),
        StructField("date", DateType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("day_name", StringType()),
        StructField("day_of_week", IntegerType()),
        StructField("week_of_year", IntegerType()),
        StructField("quarter", IntegerType()),
        StructField("is_weekend", BooleanType()),
    ]
)

FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "city",
    "state",
    "country",
    "date_key",
    "sales_amount",
    "quantity",
    "profit_amount",
    "discount_rate",
    "shipping_cost",
    "batch_id",
    "arrival_time",
]
