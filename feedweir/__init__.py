"""Keep keyed tables up to date from incremental change feeds with Spark."""

from feedweir.registry import ColumnSpec, ForeignKey, Registry, TableSpec
from feedweir.settings import Settings, Slot, Timetable
from feedweir.sources.warehouse import Warehouse

__all__ = [
    "ColumnSpec",
    "ForeignKey",
    "Registry",
    "Settings",
    "Slot",
    "TableSpec",
    "Timetable",
    "Warehouse",
]
