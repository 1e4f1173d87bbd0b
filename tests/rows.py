"""Small order-line tables built inside tests.

All names, ids and values here are made up for the tests.
"""

from salesmart.schema import ORDER_LINE_COLUMNS, ORDER_LINE_SCHEMA

BASE = {
    "order_id": "EU-2012-000000001",
    "order_date": "2012-02-29 00:00:00",
    "customer_id": "AB-00000001",
    "customer_name": "Ann Bell",
    "product_id": "FUR-CH-00000001",
    "product_name": "Chair",
    "sales": 10.0,
    "quantity": 1,
    "profit": 1.0,
    "discount": 0.0,
    "shipping_cost": 1.5,
    "category": "Furniture",
    "sub_category": "Chairs",
    "city": "Lyon",
    "state": "Rhone",
    "country": "France",
    "region": "Central",
    "segment": "Consumer",
    "order_priority": "High",
    "ship_mode": "First Class",
    "year": 2012,
    "market": "EMEA",
    "batch_id": 1,
    "arrival_time": "2025-09-01 10:00:00",
    "customer_group": "GRP-01",
    "event_time": "2025-09-01 09:59:58",
    "file_name": "feed00/batch_1.csv",
}


def line(**overrides):
    row = dict(BASE)
    row.update(overrides)
    return tuple(row[c] for c in ORDER_LINE_COLUMNS)


def lines(spark, *rows):
    return spark.createDataFrame(list(rows), ORDER_LINE_SCHEMA)
