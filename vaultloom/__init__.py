"""Data Vault and star-schema loading on plain Spark and Parquet."""

from vaultloom.functions.masking import Mask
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
from vaultloom.plans.warehouse import Warehouse

__all__ = [
    "Dimension",
    "Entity",
    "Fact",
    "Field",
    "Hub",
    "KeyedFact",
    "Link",
    "Mask",
    "Model",
    "MultiActiveSatellite",
    "PointInTime",
    "Satellite",
    "Source",
    "VersionLog",
    "Warehouse",
]
