"""Warehouse model for the online shop: four sources, nine Data Vault tables and a four-table star schema."""

from dataclasses import replace
from datetime import datetime

from vaultloom.model import (
    Dimension,
    Entity,
    Fact,
    Field,
    Hub,
    KeyedFact,
    Link,
    Model,
    MultiActiveSatellite,
    PointInTime,
    Satellite,
    Source,
    VersionLog,
)

# The catalog database that BI tools connect to, and the snapshot timestamp of the persistent point-in-time table.
DATABASE = "starSchema"
AUDIT_DATE = datetime(2025, 7, 29)

CUSTOMER = Entity("customer", ("customer_id",))
PRODUCT = Entity("product", ("product_id",))
ORDER = Entity("order", ("order_id",))
RETURN = Entity("return", ("return_id",))

# Record sources, CSV headers and column types as delivered by the shop's source systems.
CUSTOMERS = Source(
    "customer",
    CUSTOMER,
    (
        Field("customer_id", "string", "CustomerID"),
        Field("customer_name", "string", "CustomerName"),
        Field("email", "string", "Email"),
        Field("join_date", "date", "JoinDate"),
    ),
    policy={"customer_name": "redact", "email": "hash"},
)
PRODUCTS = Source(
    "productCatalog",
    PRODUCT,
    (
        Field("product_id", "string", "ProductID"),
        Field("product_name", "string", "ProductName"),
        Field("category", "string", "Category"),
        Field("price", "double", "Price"),
    ),
)
ORDERS = Source(
    "salesOrder",
    ORDER,
    (
        Field("order_id", "string", "OrderID"),
        Field("customer_id", "string", "CustomerID"),
        Field("product_id", "string", "ProductID"),
        Field("order_date", "date", "OrderDate"),
        Field("quantity", "int", "Quantity"),
    ),
)
RETURNS = Source(
    "returnsRefunds",
    RETURN,
    (
        Field("return_id", "string", "ReturnID"),
        Field("order_id", "string", "OrderID"),
        Field("product_id", "string", "ProductID"),
        Field("customer_id", "string", "CustomerID"),
        Field("return_date", "date", "ReturnDate"),
        Field("refund_amount", "double", "RefundAmount"),
        Field("reason", "string", "Reason"),
    ),
)
SOURCES = (CUSTOMERS, PRODUCTS, ORDERS, RETURNS)

HUB_CUSTOMER = Hub("hub_customer", CUSTOMERS)
HUB_PRODUCT = Hub("hub_product", PRODUCTS)
HUB_ORDER = Hub("hub_order", ORDERS)
HUBS = (HUB_CUSTOMER, HUB_PRODUCT, HUB_ORDER)

LINK_ORDER = Link("link_order", ORDERS, (CUSTOMER, ORDER, PRODUCT))
LINK_RETURN = Link("link_return", RETURNS, (RETURN, CUSTOMER, ORDER, PRODUCT))
LINKS = (LINK_ORDER, LINK_RETURN)

SAT_CUSTOMER = Satellite("sat_customer", CUSTOMERS)
SAT_PRODUCT = Satellite("sat_product", PRODUCTS)
SAT_ORDER = Satellite("sat_order", ORDERS)
SAT_RETURN = Satellite("sat_return", RETURNS)
SATELLITES = (SAT_CUSTOMER, SAT_PRODUCT, SAT_ORDER, SAT_RETURN)

VAULT = (*HUBS, *LINKS, *SATELLITES)

CUSTOMER_VERSIONS = VersionLog(SAT_CUSTOMER)
PRODUCT_VERSIONS = VersionLog(SAT_PRODUCT)

DIM_CUSTOMER = Dimension("dim_customer", HUB_CUSTOMER, SAT_CUSTOMER)
DIM_PRODUCT = Dimension("dim_product", HUB_PRODUCT, SAT_PRODUCT)

FACT_ORDERS = Fact(
    "fact_orders",
    LINK_ORDER,
    {
        SAT_ORDER: ("order_date", "quantity"),
        SAT_CUSTOMER: ("customer_name", "email"),
        SAT_PRODUCT: ("category", "price"),
    },
)
FACT_RETURNS = Fact(
    "fact_returns",
    LINK_RETURN,
    {SAT_RETURN: ("return_date", "refund_amount", "reason"), **FACT_ORDERS.columns},
)
STAR = (DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS, FACT_RETURNS)

PIT_CUSTOMER = PointInTime("pit_customer", HUB_CUSTOMER, (SAT_CUSTOMER,), (AUDIT_DATE,))

SHOP = Model(*VAULT, CUSTOMER_VERSIONS, PRODUCT_VERSIONS, *STAR, PIT_CUSTOMER)

# The same facts without history, for marts that only need current values.
CURRENT_ORDER_FACTS = Fact(
    "fact_orders_current", LINK_ORDER, FACT_ORDERS.columns, history=False
)
CURRENT_RETURN_FACTS = Fact(
    "fact_returns_current", LINK_RETURN, FACT_RETURNS.columns, history=False
)

# Order facts for a separate star schema that reference dimensions by surrogate key instead of denormalizing them.
KEYED_ORDER_FACTS = KeyedFact(
    "fact_orders_keyed",
    LINK_ORDER,
    {SAT_ORDER: ("order_date", "quantity")},
    dimensions=tuple(
        replace(dimension, unknown_member=True)
        for dimension in (DIM_CUSTOMER, DIM_PRODUCT)
    ),
)

# Keeps every offer for products listed more than once in a catalogue.
SAT_PRODUCT_OFFERS = MultiActiveSatellite("sat_product_offers", PRODUCTS)
