"""Support for warehouses loaded from multiple feeds, each with its own ID namespace."""

from dataclasses import fields, replace
from functools import cache

from vaultloom.model import Declared, Entity, Field, Model, Source

FEED_COLUMN = "feed"


def with_feeds(model: Model) -> Model:
    """Return a copy of the model with `feed` added to every business key, so IDs cannot collide across feeds."""

    def convert_value(value):
        if isinstance(value, Entity):
            return value.keyed_by(FEED_COLUMN, *value.key)
        if isinstance(value, tuple):
            return tuple(map(convert_value, value))
        if isinstance(value, dict):
            return {convert_value(key): item for key, item in value.items()}
        return convert_table(value) if value in model.tables.values() else value

    @cache
    def convert_table(table: Declared) -> Declared:
        if isinstance(table, Source):
            return replace(
                table,
                entity=convert_value(table.entity),
                fields=(Field(FEED_COLUMN), *table.fields),
            )
        return replace(
            table,
            **{
                field.name: convert_value(getattr(table, field.name))
                for field in fields(table)
            }
        )

    return Model(*map(convert_table, model.tables.values()))
