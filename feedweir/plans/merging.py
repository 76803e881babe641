"""Merge staged changes into the affected partitions of a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedweir.operators.staged_merge import StagedMerge
from feedweir.operators.staging import keyed_rows
from feedweir.registry import TableSpec
from feedweir.sources.warehouse import Release, Warehouse


class StoredMerge(StagedMerge):
    """A merge that reads and rewrites only the partitions affected by the staged changes."""

    def __init__(
        self, warehouse: Warehouse, staged: DataFrame, spec: TableSpec, change_rows: int
    ):
        self._partitions = warehouse.touched(spec, keyed_rows(staged, spec))
        super().__init__(
            warehouse.read(spec.name, partitions=self._partitions),
            staged,
            spec,
            change_rows,
        )

    def write(self, release: Release, merge_effects: DataFrame | None = None) -> None:
        """Write the merged partitions, reusing precomputed `merge_effects` if provided."""
        merged = (
            self.table() if merge_effects is None else self.table_from(merge_effects)
        )
        release.replace_keyed(self.spec, merged, self._partitions)
