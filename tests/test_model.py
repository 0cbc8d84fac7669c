"""Tests that model declarations are validated at construction time."""

import pytest

from vaultloom import (
    Dimension,
    Entity,
    Fact,
    Field,
    Hub,
    Link,
    Model,
    Satellite,
    Source,
    shop,
)


def test_model_lists_tables_in_dependency_order():
    assert list(Model(shop.DIM_PRODUCT).tables) == [
        "raw_product",
        "hub_product",
        "sat_product",
        "dim_product",
    ]


@pytest.mark.parametrize(
    ("declare", "complaint"),
    [
        (
            lambda: Source("stores", Entity("store", ("store_id",)), (Field("city"),)),
            "store_id",
        ),
        (lambda: Link("link", shop.CUSTOMERS, (shop.CUSTOMER, shop.ORDER)), "order_id"),
        (lambda: Satellite("sat", shop.PRODUCTS, ("colour",)), "colour"),
        (lambda: Dimension("dim", shop.HUB_CUSTOMER, shop.SAT_PRODUCT), "product_id"),
        (
            lambda: Fact("fact", shop.LINK_ORDER, {shop.SAT_RETURN: ("reason",)}),
            "return_id",
        ),
        (
            lambda: Fact("fact", shop.LINK_ORDER, {shop.SAT_ORDER: ("customer_id",)}),
            "more than one table",
        ),
        (
            lambda: Model(shop.HUB_ORDER, Hub("hub_order", shop.RETURNS)),
            "two different tables",
        ),
    ],
)
def test_rejects_inconsistent_declarations(declare, complaint):
    with pytest.raises(ValueError, match=complaint):
        declare()
