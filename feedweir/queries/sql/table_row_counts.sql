SELECT 'stockexchangemaster' AS table_name, count(*) AS row_count FROM stockexchangemaster
UNION ALL SELECT 'company_master', count(*) FROM company_master
UNION ALL SELECT 'board', count(*) FROM board
UNION ALL SELECT 'complistings', count(*) FROM complistings
UNION ALL SELECT 'monthlyprice', count(*) FROM monthlyprice
UNION ALL SELECT 'resultsf_ind_ex1', count(*) FROM resultsf_ind_ex1
UNION ALL SELECT 'ingestion_runs', count(*) FROM ingestion_runs
UNION ALL SELECT 'rejected_ingestion_rows', count(*) FROM rejected_ingestion_rows
UNION ALL SELECT 'raw_api_payloads', count(*) FROM raw_api_payloads
