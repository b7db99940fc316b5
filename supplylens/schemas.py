"""Declared schemas of the purchasing tables.

Sources are always read with these schemas, never inferred, so a CSV, JDBC
or Parquet copy of a table yields the same columns and types. Money is
``decimal(28,9)``, quantities ``decimal(18,4)``; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "ts": T.TimestampNTZType(),
    "money": T.DecimalType(28, 9),
    "qty": T.DecimalType(18, 4),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split():
        name, kind = item.split(":")
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


QUOTE_LINES = _schema(
    "quote_id:bigint map_id:bigint company_id:int map_number:int map_date:ts "
    "created_by:bigint round_id:bigint round_seq:int round_opened_at:ts "
    "map_item_id:bigint item_seq:int material_id:bigint material_code:string "
    "material_desc:string unit:string requested_qty:qty supplier_code:string "
    "supplier_name:string quoted_at:ts unit_price:money line_total:money "
    "last_purchase_price:money payment_terms:string observation:string"
)

PURCHASE_ORDERS = _schema(
    "order_id:bigint order_number:int map_id:bigint map_number:int order_date:ts "
    "status:string created_by:bigint supplier_code:string supplier_name:string "
    "payment_terms:string gross_total:money discount_total:money freight:money "
    "order_total:money evolved_at:ts delivery_city:string urgent:string"
)

ORDER_ITEMS = _schema(
    "order_item_id:bigint order_id:bigint map_item_id:bigint line_number:int "
    "material_id:bigint material_code:string material_desc:string unit_price:money "
    "purchased_qty:qty served_qty:qty cancelled_qty:qty gross_value:money "
    "item_status:string cost_center:string invoice_number:string invoice_date:ts"
)

MATERIAL_REQUESTS = _schema(
    "request_id:bigint request_number:int map_id:bigint request_date:ts status:string "
    "requester:string requester_department:string created_by:bigint urgent:string "
    "delivery_city:string"
)

MATERIAL_REQUEST_ITEMS = _schema(
    "item_id:bigint request_id:bigint line_number:int material_id:bigint "
    "material_code:string material_desc:string unit:string requested_qty:qty "
    "served_qty:qty cancelled_qty:qty item_status:string map_number:int"
)

PURCHASE_REQUESTS = _schema(
    "request_id:bigint request_number:int request_date:ts status:string requester:string "
    "buyer_name:string map_number:int map_number_list:string cancel_reason:string"
)

PURCHASE_REQUEST_ITEMS = _schema(
    "item_id:bigint request_id:bigint line_number:int material_id:bigint "
    "requested_qty:qty budget_price:money mr_item_id:bigint map_item_id:bigint"
)

PURCHASE_PROCESS = _schema(
    "process_row_id:bigint material_request_id:bigint purchase_request_id:bigint "
    "request_date:ts material_code:string requested_qty:qty map_number:int map_date:ts "
    "order_number:int gross_value:money stage:string"
)

APPROVALS = _schema(
    "approval_id:bigint process_id:bigint approver_type_id:bigint user_id:bigint "
    "approval_status:int created_at:ts approved_at:ts"
)

APPROVER_TYPES = _schema("approver_type_id:bigint description:string")

EMPLOYEES = _schema(
    "user_id:bigint employee_code:string employee_name:string login:string department:string"
)

QUOTE_DELIVERIES = _schema(
    "delivery_line_id:bigint delivery_id:bigint delivered_at:ts quote_id:bigint change:string "
    "unit_price:money line_total:money"
)

TABLES: dict[str, T.StructType] = {
    "quote_lines": QUOTE_LINES,
    "purchase_orders": PURCHASE_ORDERS,
    "order_items": ORDER_ITEMS,
    "material_requests": MATERIAL_REQUESTS,
    "material_request_items": MATERIAL_REQUEST_ITEMS,
    "purchase_requests": PURCHASE_REQUESTS,
    "purchase_request_items": PURCHASE_REQUEST_ITEMS,
    "purchase_process": PURCHASE_PROCESS,
    "approvals": APPROVALS,
    "approver_types": APPROVER_TYPES,
    "employees": EMPLOYEES,
    "quote_deliveries": QUOTE_DELIVERIES,
}

# Row key of each table: the column that identifies a row (copies of a
# quote line or process row share it).
KEYS: dict[str, str] = {
    "quote_lines": "quote_id",
    "purchase_orders": "order_id",
    "order_items": "order_item_id",
    "material_requests": "request_id",
    "material_request_items": "item_id",
    "purchase_requests": "request_id",
    "purchase_request_items": "item_id",
    "purchase_process": "process_row_id",
    "approvals": "approval_id",
    "approver_types": "approver_type_id",
    "employees": "user_id",
    "quote_deliveries": "delivery_line_id",
}

MONEY = T.DecimalType(38, 9)
QUANTITY = T.DecimalType(38, 4)
