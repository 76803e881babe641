SELECT * FROM ingestion_runs WHERE requested_date = DATE '2024-03-30' AND status <> 'SUCCESS'
