"""The common data model and how each store's tables map onto it.

Store A's column names are the common model. Store B names the same things
differently; each mapping below renames store B's columns to store A's. A third store whose
tables look like one of these needs nothing here: a load config names its tables, and their
columns tell which entity they hold and how to rename them. A store with columns of its own
needs its mappings in ``SOURCE_TABLES``.
"""

from __future__ import annotations

from dataclasses import dataclass

STORE_A = "store-a"
STORE_B = "store-b"
STORES = (STORE_A, STORE_B)

# Store B customer columns -> common model.
CUSTOMER_INFO_TO_CDM = {
    "CustID": "CustomerID",
    "FName": "FirstName",
    "LName": "LastName",
    "EmailAddr": "Email",
    "PhoneNum": "Phone",
    "Street": "Address",
    "Town": "City",
    "Region": "State",
    "PostalCode": "ZipCode",
    "CreateDt": "CreatedDate",
    "UpdateDt": "ModifiedDate",
}

# Store B product columns -> common model.
PRODUCT_CATALOG_TO_CDM = {
    "ProdID": "ProductID",
    "ProdName": "ProductName",
    "Cat": "Category",
    "SubCat": "SubCategory",
    "ListPrice": "Price",
    "AvailableQty": "StockQty",
    "VendorName": "Supplier",
    "CreateDt": "CreatedDate",
    "UpdateDt": "ModifiedDate",
}

# Store B order header columns -> common model.
ORDER_LOG_TO_CDM = {
    "OrdID": "OrderID",
    "CustID": "CustomerID",
    "OrdDate": "OrderDate",
    "ShipDt": "ShipDate",
    "OrdStatus": "Status",
    "GrandTotal": "TotalAmount",
    "PayMode": "PaymentMethod",
    "ShipAddr": "ShippingAddress",
    "CreateDt": "InsertDate",
    "UpdateDt": "ModifiedDate",
}

# Store B order line columns -> common model. Store B's discount is a percentage.
ORDER_DETAILS_TO_CDM = {
    "DetailID": "OrderItemID",
    "OrdID": "OrderID",
    "ProdID": "ProductID",
    "Qty": "Quantity",
    "Price": "UnitPrice",
    "DiscountPct": "Discount",
    "Amount": "LineTotal",
    "CreateDt": "InsertDate",
}

# Store B category columns -> common model.
CATEGORIES_TO_CDM = {
    "CatID": "CategoryID",
    "CatName": "CategoryName",
    "ParentCat": "ParentCategory",
}


@dataclass(frozen=True)
class SourceTable:
    """One table of one store's source system."""

    datasource: str
    tablename: str            # as the load config names it, e.g. "dbo.customers"
    entity: str               # silver entity it feeds
    to_cdm: dict              # rename map onto the common model (empty for store A)
    watermark: str | None     # source column of the incremental bound; None = full load
    percent_discount: bool = False  # Discount is a percentage, not a fraction

    @property
    def short_name(self) -> str:
        return self.tablename.split(".")[-1]


SOURCE_TABLES = (
    SourceTable(STORE_A, "dbo.customers", "customers", {}, "ModifiedDate"),
    SourceTable(STORE_A, "dbo.products", "products", {}, "ModifiedDate"),
    SourceTable(STORE_A, "dbo.orders", "orders", {}, "ModifiedDate"),
    SourceTable(STORE_A, "dbo.order_items", "order_items", {}, "InsertDate"),
    SourceTable(STORE_A, "dbo.product_categories", "product_categories", {}, None),
    SourceTable(STORE_B, "dbo.customer_info", "customers", CUSTOMER_INFO_TO_CDM, "UpdateDt"),
    SourceTable(STORE_B, "dbo.product_catalog", "products", PRODUCT_CATALOG_TO_CDM, "UpdateDt"),
    SourceTable(STORE_B, "dbo.order_log", "orders", ORDER_LOG_TO_CDM, "UpdateDt"),
    SourceTable(STORE_B, "dbo.order_details", "order_items", ORDER_DETAILS_TO_CDM, "CreateDt",
                percent_discount=True),
    SourceTable(STORE_B, "dbo.product_categories", "product_categories", CATEGORIES_TO_CDM, None),
)


def _named_columns(table: SourceTable) -> set[str]:
    """The columns a table has as its store names them."""
    common = {name for t in SOURCE_TABLES if t.entity == table.entity for name in t.to_cdm.values()}
    return set(table.to_cdm) or common


def table_layout(columns: list[str], entity: str | None = None) -> SourceTable:
    """The known table that ``columns`` fit best, of one entity or of all.

    Every store's tables are told by their columns, so a store is known by its load config
    alone. Columns that fit no table are an error.
    """
    def fit(table: SourceTable) -> float:
        named = _named_columns(table)
        return len(named.intersection(columns)) / len(named)

    best = max((t for t in SOURCE_TABLES if entity in (None, t.entity)), key=fit)
    if not fit(best):
        raise KeyError(f"no known table has the columns {sorted(columns)}")
    return best


def entity_sources(entity: str) -> dict[str, SourceTable]:
    """The source table of each store that feeds one silver entity."""
    return {t.datasource: t for t in SOURCE_TABLES if t.entity == entity}


# Silver entity names, in the order a refresh writes them.
SILVER_TABLES = ("customers", "products", "orders", "order_items",
                 "product_categories", "product_reviews")
GOLD_TABLES = ("dim_customer", "dim_product", "dim_product_category", "dim_date",
               "fact_orders")
