"""Names and schemas of the input and control tables. Target table schemas are defined in the registry."""

REGISTRY = "feed_registry"
DELIVERIES = "feed_deliveries"
LEDGER = "ingestion_runs"
QUEUE = "rejected_ingestion_rows"
ARCHIVE = "raw_api_payloads"
SUMMARY = "daily_summary"
ALERTS = "alerts"
DELIVERY_OUTCOMES = "delivery_outcomes"
LAST_GOOD_PAYLOADS = "last_good_payloads"
REFUSED_PAYLOADS = "refused_payloads"
LATEST_REPLAY = "latest_replay"
RELEASED_ROWS = "released_rows"

# A scope is one unit of work. Completed scopes are skipped unless a rerun is forced.
SCOPE_COLUMNS = ("feed_name", "requested_date", "execution_context", "execution_window")
# Fetched, landed and streamed deliveries use separate ID sequences, so a delivery needs a composite key.
DELIVERY_COLUMNS = ("delivery_id", *SCOPE_COLUMNS, "received_at")
ROW_COUNT_COLUMNS = ("rows_received", "rows_upserted", "rows_deleted", "rows_rejected")

_SCOPE_DDL = "feed_name string, requested_date date, execution_context string, execution_window string"
_ROW_COUNTS_DDL = ", ".join(f"{name} bigint" for name in ROW_COUNT_COLUMNS)

SCHEMAS = {
    REGISTRY: """
        feed_name string, load_rank int, feed_group string, key_columns array<string>,
        parents array<struct<column_name: string, parent_table: string>>,
        aliases array<struct<alias_name: string, column_name: string>>,
        table_columns array<struct<column_name: string, column_type: string, max_length: int>>,
        buckets int, partition_by string, partitions int""",
    DELIVERIES: f"""
        delivery_id bigint, {_SCOPE_DDL}, forced boolean, received_at timestamp_ntz,
        faults array<int>, http_status int, body string, error string, fetch_seconds double""",
    LEDGER: f"""
        run_id bigint, {_SCOPE_DDL}, status string, http_status int, {_ROW_COUNTS_DDL}, duration_seconds bigint,
        error_message string, payload_hash string, started_at timestamp_ntz, finished_at timestamp_ntz""",
    QUEUE: """
        reject_id bigint, feed_name string, requested_date date, reason string, row_payload string,
        created_at timestamp_ntz, retry_count int, resolved boolean, resolved_at timestamp_ntz,
        last_retry_at timestamp_ntz, payload_hash string, charged_for array<string>""",
    ARCHIVE: """
        payload_id bigint, feed_name string, requested_date date, payload string,
        received_at timestamp_ntz, delivery_id bigint, execution_context string, execution_window string,
        received_date date""",
    SUMMARY: f"""
        summary_date date, feeds_success bigint, feeds_failed bigint, {_ROW_COUNTS_DDL},
        total_duration_seconds bigint""",
    ALERTS: """
        origin string, origin_id bigint, feed_name string, title string, detail string,
        raised_at timestamp_ntz""",
    DELIVERY_OUTCOMES: f"""
        delivery_id bigint, {_SCOPE_DDL}, table_name string, status string, failed_step string,
        http_status int, {_ROW_COUNTS_DDL}, table_growth bigint, error_message string, warning string,
        payload_hash string, received_at timestamp_ntz, finished_at timestamp_ntz""",
    LAST_GOOD_PAYLOADS: "feed_name string, payload_hash string",
    REFUSED_PAYLOADS: """
        origin string, origin_id bigint, feed_name string, requested_date date, status string,
        failed_step string, error_message string""",
    LATEST_REPLAY: """
        feed_name string, retried bigint, resolved bigint, still_pending bigint, failed bigint,
        replayed_at timestamp_ntz""",
}

CONTROL_TABLES = (LEDGER, QUEUE, ARCHIVE, SUMMARY, ALERTS)

# Partition column or expression per table, chosen so that each job reads and rewrites only the partitions it
# needs: the requested dates for a load, unresolved rows for a replay, and the oldest dates for a cleanup.
PARTITION_COLUMNS = {
    DELIVERIES: "requested_date",
    DELIVERY_OUTCOMES: "requested_date",
    LEDGER: "requested_date",
    QUEUE: "resolved",
    ARCHIVE: "received_date",
    ALERTS: "CAST(raised_at AS date)",
}

# Incrementing ID column per table. New IDs continue from the highest one assigned so far.
ID_COLUMNS = {
    DELIVERIES: "delivery_id",
    LEDGER: "run_id",
    QUEUE: "reject_id",
    ARCHIVE: "payload_id",
}


def bulk_schema(table_schema: str) -> str:
    """Return the DDL schema of a table's typed change batches."""
    return (
        "batch_id bigint, row_seq bigint, requested_date date, received_at timestamp_ntz, "
        f"{table_schema}, sent_fields array<string>"
    )
