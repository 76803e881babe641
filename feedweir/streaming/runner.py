"""Write a stream to a warehouse with exactly-once semantics for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedweir.registry import TableSpec
from feedweir.sources.scratch import Scratch
from feedweir.sources.warehouse import Partitions, Release, Warehouse, every_partition

CommitMetadata = dict[str, object]
WriteFn = Callable[[DataFrame, Release], None]
PublishFn = Callable[[DataFrame, CommitMetadata], None]


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job whose checkpoint is stored alongside the tables it maintains.

    Each micro-batch commits its tables together with its batch ID. If the stream stops between that commit and
    the checkpoint commit, the replayed micro-batch is detected and writes nothing. `every` is the trigger
    interval, such as "5 minutes". Without it, the stream processes the available data and stops.
    """

    warehouse: Warehouse
    name: str
    every: str | None = None

    def start(
        self,
        df: DataFrame,
        write_fn: WriteFn,
        mode: str = "append",
        reads_once: bool = False,
    ) -> StreamingQuery:
        """Start the stream, calling `write_fn` to add each micro-batch to a release."""

        def publish_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
            with self.warehouse.release() as release:
                release.marks.update(metadata)
                write_fn(batch_df, release)

        return self.start_publishing(df, publish_batch, mode, reads_once)

    def start_publishing(
        self,
        df: DataFrame,
        publish_fn: PublishFn,
        mode: str = "append",
        reads_once: bool = False,
    ) -> StreamingQuery:
        """Start the stream, calling `publish_fn` for each micro-batch.

        `publish_fn` must record the given commit metadata in its last release. Unless `reads_once` is set, the
        micro-batch is materialized first so that it can be read multiple times.
        """
        mark_key = f"stream {self.name}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.warehouse.mark(mark_key) == batch_id:
                # Stateful operators only commit state when the micro-batch executes, so a replay must still run.
                batch_df.write.format("noop").mode("append").save()
                return
            with Scratch(self.warehouse.spark) as scratch:
                publish_fn(
                    batch_df if reads_once else scratch.keep(batch_df),
                    {mark_key: batch_id},
                )

        writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
        writer = writer.option(
            "checkpointLocation", f"{self.warehouse.root}/_checkpoints/{self.name}"
        )
        return (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        ).start()

    def result(self) -> DataFrame:
        """Read the job's output table, which has the same name as the job."""
        return self.warehouse.read(self.name)

    def stored_like(
        self,
        table: str,
        template_df: DataFrame,
        partitions: Partitions = every_partition,
    ) -> DataFrame:
        """Read `table` if it exists; otherwise return an empty DataFrame with the schema of `template_df`."""
        return (
            self.warehouse.read(table, partitions=partitions)
            if self.warehouse.exists(table)
            else template_df.limit(0)
        )

    def update(
        self,
        release: Release,
        table: str,
        spec: TableSpec,
        new_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        concerned: DataFrame | None = None,
    ) -> DataFrame:
        """Rewrite the affected partitions of a keyed table by applying `merge_fn`, and return the written rows.

        A partition is affected if it holds a key from `concerned`, which defaults to `new_df`.
        `new_df` must have the table's schema.
        """
        partitions = self.warehouse.touched(
            spec, new_df if concerned is None else concerned, table
        )
        return release.replace_keyed(
            spec,
            merge_fn(self.stored_like(table, new_df, partitions)),
            partitions,
            table,
        )
