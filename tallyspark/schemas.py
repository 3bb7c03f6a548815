"""Declared schemas of every source table, plus the shop's status codes.

Schemas are fixed and never inferred.  Times are UTC instants (``timestamp``)
except ``shop_orders.date_cancelled`` (``timestamp_ntz``).  Money is
``decimal(10,2)``, tariff prices ``decimal(12,6)``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Spark DDL of each source table, in column order.
TABLE_DDL: dict[str, str] = {
    # telecom
    "cdr": (
        "cid bigint, src_ip string, dst_ip string, src_number_out string, dst_number_out string, "
        "src_number_bill string, dst_number_bill string, setup_time timestamp, connect_time timestamp, "
        "disconnect_time timestamp, elapsed_time int, bill_date timestamp, bill_time string"
    ),
    "oper_ip": "id bigint, ip_op string, op_id bigint, start_date timestamp, stop_date timestamp",
    "site": "id bigint, oper_id bigint, rate_o bigint, rate_t bigint",
    "operators": "id bigint, opername string, orgname string, tels string",
    "rates": (
        "id bigint, rate_id bigint, code_id bigint, price decimal(12,6), rate_date timestamp, "
        "stop_date timestamp, time_id int"
    ),
    "dest_code": "dest_id bigint, code string, country_code bigint",
    "countries": "country_code bigint, country_name string",
    # shop
    "catalog_feed": (
        "product_id string, exported_at timestamp, name string, "
        "category_path array<struct<id: string, name: string>>, "
        "manufacturer struct<id: string, name: string>, "
        "offers array<struct<id: string, supplier_id: string, supplier_name: string, "
        "price: decimal(10,2), available_count: int, "
        "attributes: array<struct<category_attribute_id: string, name: string, type: string, value: string>>>>"
    ),
    "accounts": "id string, name string, balance decimal(10,2)",
    "shop_orders": (
        "id string, client_id string, date_created timestamp, status int, date_paid timestamp, "
        "date_cancelled timestamp_ntz"
    ),
    "order_lists": (
        "id string, order_id string, product_offer_id string, count int, actual_unit_price decimal(10,2)"
    ),
    "recharge_transactions": (
        "id string, client_id string, sum decimal(10,2), status int, date_created timestamp, "
        "date_accepted timestamp"
    ),
    "order_transactions": (
        "id string, order_id string, sum decimal(10,2), status int, date_created timestamp, "
        "date_accepted timestamp, date_canceled timestamp"
    ),
    "deliveries": "id string, offer_id string, quantity int, delivered_at timestamp",
}

TELECOM_TABLES = ("cdr", "oper_ip", "site", "operators", "rates", "dest_code", "countries")
SHOP_TABLES = ("catalog_feed", "accounts", "shop_orders", "order_lists", "recharge_transactions")

# Order statuses.
ORDER_CART = 1
ORDER_PAID = 2
ORDER_CANCELLED = 3

# Ledger (top-up and payment) statuses.
TX_IN_PROGRESS = 1
TX_COMPLETED = 5
TX_CANCELLED = 9


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of a source table."""
    return StructType.fromDDL(TABLE_DDL[name])
