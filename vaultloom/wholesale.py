"""A second model for the same loaders: a wholesaler's tables, with integer keys and a three-way link."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

from vaultloom.model import (
    Entity,
    Hub,
    Link,
    Model,
    Satellite,
    Source,
    fields_from_schema,
)

ORDER = Entity("order", ("o_orderkey",))
PART = Entity("part", ("p_partkey",))
SUPPLIER = Entity("supplier", ("s_suppkey",))

ENTITIES_BY_TABLE = {"orders": ORDER, "part": PART, "supplier": SUPPLIER}
LINE_ITEM_TABLE = "lineitem"
TABLES = (*ENTITIES_BY_TABLE, LINE_ITEM_TABLE)


def declare(schemas: Mapping[str, StructType]) -> Model:
    """Build the model from the table schemas: a hub and a satellite per entity, plus a link for the line items."""
    sources = [
        Source(table, entity, fields_from_schema(schemas[table]))
        for table, entity in ENTITIES_BY_TABLE.items()
    ]
    line_source = Source(
        LINE_ITEM_TABLE,
        Entity("line", ("l_orderkey",)),
        fields_from_schema(schemas[LINE_ITEM_TABLE]),
    )
    link_members = (
        ORDER.keyed_by("l_orderkey"),
        PART.keyed_by("l_partkey"),
        SUPPLIER.keyed_by("l_suppkey"),
    )
    return Model(
        *[Hub(f"hub_{source.entity.name}", source) for source in sources],
        *[Satellite(f"sat_{source.entity.name}", source) for source in sources],
        Link("link_line", line_source, link_members),
    )
