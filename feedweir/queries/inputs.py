"""Readers for bulk changes to the monthly prices table, shared by several query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.plans.bulk import BulkChanges
from feedweir.queries import PRICES
from feedweir.schemas import bulk_schema
from feedweir.sources.warehouse import Warehouse

PRICE_CHANGES = "price_changes"


def _schema(warehouse: Warehouse) -> str:
    return bulk_schema(warehouse.registry.tables[PRICES].schema)


def price_changes(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(PRICE_CHANGES, _schema(warehouse))


def read_price_change_stream(warehouse: Warehouse) -> DataFrame:
    return warehouse.stream(PRICE_CHANGES, _schema(warehouse))


def read_price_batches(warehouse: Warehouse) -> BulkChanges:
    return BulkChanges(warehouse, PRICES, price_changes(warehouse))
