"""Queries that fetch, parse and validate payloads before they are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, size, when, zip_with

from feedweir.functions.binding import complex_lit
from feedweir.functions.coerce import INTEGER_DIGITS, STRING_TYPE, TIMESTAMP_TYPE
from feedweir.operators import (
    fields,
    merge,
    parents,
    payloads,
    staging,
    timetable,
    validation,
    wide,
)
from feedweir.operators.joins import ensure_parallelism
from feedweir.plans.verdicts import (
    get_accepted_payloads,
    evaluate_deliveries,
    evaluate_table_deliveries,
)
from feedweir.registry import FLAG
from feedweir.schemas import ARCHIVE, DELIVERIES
from feedweir.settings import DEFAULTS
from feedweir.sources.fetch import fetch, recorded_source
from feedweir.sources.scratch import Scratch, pin
from feedweir.sources.warehouse import Warehouse


def _read_answered_deliveries(warehouse: Warehouse, *tables: str) -> DataFrame:
    deliveries_df = warehouse.read(DELIVERIES).filter(payloads.has_response_body())
    filtered_df = (
        deliveries_df.filter(payloads.matches_tables(*tables))
        if tables
        else deliveries_df
    )
    return ensure_parallelism(filtered_df.select("delivery_id", "feed_name", "body"))


def _read_data_payloads(warehouse: Warehouse, *tables: str) -> DataFrame:
    return payloads.parse_data_payloads(
        _read_answered_deliveries(warehouse, *tables), warehouse.registry
    )


def _cells(warehouse: Warehouse, *passthrough_columns: str) -> DataFrame:
    return fields.supplied_cells(
        _read_data_payloads(warehouse), warehouse.registry, *passthrough_columns
    )


def _staged(warehouse: Warehouse, *tables: str) -> DataFrame:
    registry = warehouse.registry
    converted_df = staging.with_converted_columns(
        fields.with_source_indexes(_read_data_payloads(warehouse, *tables), registry),
        registry,
    )
    return staging.explode_staged_rows(
        converted_df.withColumn("row_count", size("records")), registry, "delivery_id"
    )


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retry policy to each recorded request and return its attempt count, wait time and outcome."""
    deliveries_df = Warehouse.copy_of(spark, data_dir).read(DELIVERIES)
    requests_df = deliveries_df.select(
        "delivery_id", "feed_name", "requested_date", "faults", "http_status", "body"
    )
    return fetch(requests_df, recorded_source, pause=None).selectExpr(
        "delivery_id",
        "tries",
        "waited_seconds",
        "last_status",
        "outcome",
        "CAST(length(body) AS bigint) AS body_length",
    )


def resolve_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested feed name to its stored table, if any, and count its deliveries."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    delivery_counts_df = (
        warehouse.read(DELIVERIES)
        .groupBy("feed_name")
        .agg(count("*").alias("deliveries"))
    )
    return payloads.with_table_name(delivery_counts_df, warehouse.registry)


def payload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response body as populated, empty, malformed or broken, and count its rows and fields."""
    classified_df = payloads.with_shape(
        _read_answered_deliveries(Warehouse.copy_of(spark, data_dir))
    )
    return classified_df.select("delivery_id", "shape", "row_count", "field_count")


def explode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each payload into one row per record, with the record's position and all its fields."""
    records_df = payloads.explode_records(
        _read_answered_deliveries(Warehouse.copy_of(spark, data_dir)),
        "delivery_id",
        "feed_name",
    )
    return records_df.select(
        "delivery_id",
        "row_seq",
        "feed_name",
        "field_count",
        "null_fields",
        "flag_text",
        "row_json",
    )


def payload_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each JSON body, ignoring formatting, and identify deliveries with duplicate payloads."""
    return payloads.group_duplicate_payloads(
        _read_answered_deliveries(Warehouse.copy_of(spark, data_dir))
    )


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each payload's fields to target columns and classify each field as used, shadowed or unknown."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    return fields.classify_fields(
        _read_data_payloads(warehouse), warehouse.registry, "delivery_id"
    )


def coerce_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each supplied value to its target column's type. Blank and unparseable values become null."""
    data_type = col("target.data_type")
    value = col("value")
    return _cells(Warehouse.copy_of(spark, data_dir), "delivery_id").select(
        "delivery_id",
        "row_seq",
        "column_name",
        when(data_type.isin(*INTEGER_DIGITS), value.cast("bigint")).alias("int_value"),
        when(
            ~data_type.isin(*INTEGER_DIGITS, TIMESTAMP_TYPE, STRING_TYPE),
            value.cast("double"),
        ).alias("number_value"),
        when(data_type == TIMESTAMP_TYPE, value.cast(TIMESTAMP_TYPE)).alias(
            "time_value"
        ),
        when(data_type == STRING_TYPE, value).alias("text_value"),
    )


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the supplied values that type coercion silently converts to null, per table and column."""
    return fields.count_conversion_outcomes(
        _cells(Warehouse.copy_of(spark, data_dir), "table_name")
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, oversized strings, fractional values and numeric overflow per payload and column."""
    return fields.constraint_violations(
        _cells(Warehouse.copy_of(spark, data_dir), "delivery_id"), "delivery_id"
    )


def normalize_board_rows(
    spark: SparkSession, data_dir: str, table: str = "board"
) -> DataFrame:
    """Cast a feed's records, valid or not, to its table schema and write them with their supplied column names."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    spec = warehouse.registry.tables[table]
    column_names = complex_lit(spec.column_names, "array<string>")
    supplied_names = zip_with(
        "supplied",
        column_names,
        lambda supplied, name: when(supplied | (name == FLAG), name),
    )
    staged_df = _staged(warehouse, table).withColumn(
        "supplied_columns", array_join(supplied_names, ",")
    )
    typed_df = staging.typed_rows(
        staged_df, spec, "delivery_id", "row_seq", "supplied_columns"
    )
    with warehouse.release() as release:
        output_df = typed_df.select(
            "delivery_id", "row_seq", *spec.column_names, "supplied_columns"
        )
        return release.replace(f"{table}_staged", output_df)


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each payload based on its flags, delete ratio and key columns."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    mapped_df = fields.with_column_mapping(
        _read_data_payloads(warehouse), warehouse.registry
    )
    validated_df = validation.with_validation_results(mapped_df, warehouse.registry)
    return validated_df.selectExpr(
        "delivery_id", "errors IS NULL AS valid", "errors", "warning"
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing upserts that reference an unknown exchange, causing their payload to fail."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    linked_df = parents.with_foreign_key_links(
        _staged(warehouse, "complistings"), warehouse.registry
    )
    violations_df = parents.find_missing_parents(
        linked_df,
        warehouse.stored_tables(),
        warehouse.registry,
        "delivery_id",
        "row_seq",
    )
    return violations_df.selectExpr(
        "delivery_id", "row_seq", "owner_key AS fincode", "parent_key AS stk_id"
    )


def restricted_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company and exchange deletes that are blocked by child rows, along with the referencing tables."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    registry = warehouse.registry
    linked_df = parents.with_foreign_key_links(
        _staged(warehouse, *(spec.name for spec in registry.parents)), registry
    )
    restricted_df = parents.find_restricted_deletes(
        linked_df, warehouse.stored_tables(), registry, "delivery_id"
    )
    return restricted_df.select(
        "delivery_id", "parent_key", "child_table", "parent_table", "child_rows"
    )


def classify_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each delivery against the stored tables and return its expected status and failing step, if any."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    return evaluate_deliveries(warehouse, warehouse.read(DELIVERIES)).select(
        "delivery_id", "status", "failed_step"
    )


def results_changed_cells(
    spark: SparkSession, data_dir: str, table: str = "resultsf_ind_ex1"
) -> DataFrame:
    """Return a cell-level diff of the stored numeric values that incoming payloads would change."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    spec = warehouse.registry.tables[table]
    with Scratch(spark) as scratch:
        accepted_df, _ = get_accepted_payloads(
            *evaluate_table_deliveries(
                warehouse, table, warehouse.read(DELIVERIES), scratch
            )
        )
        staged_df = staging.explode_staged_rows(
            accepted_df.withColumnRenamed("delivery_id", "batch"),
            warehouse.registry,
            "batch",
        )
        deduplicated_df = merge.deduplicate_upserts(
            staging.keyed_rows(staged_df, spec, "batch", "row_seq", "supplied"), spec
        )
        changed_cells_df = pin(
            wide.find_changed_cells(
                warehouse.read(table), deduplicated_df, spec, "double"
            )
        )
    return changed_cells_df.withColumnRenamed("batch", "delivery_id")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source fields that are silently dropped on load and when they appeared."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    archived_df = warehouse.read(ARCHIVE).selectExpr(
        "payload_id", "feed_name", "requested_date", "payload AS body"
    )
    parsed_df = payloads.parse_data_payloads(
        ensure_parallelism(archived_df), warehouse.registry
    )
    return fields.dropped_fields(parsed_df, warehouse.registry, "payload_id")


def assign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archived payload to a schedule window in the market's time zone and compute its arrival delay."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    windowed_df = timetable.with_schedule_window(
        warehouse.read(ARCHIVE), warehouse.registry, DEFAULTS.timetable
    )
    return windowed_df.select(
        "payload_id", "window_label", "slot_date", "delay_seconds"
    )
