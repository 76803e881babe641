-- The bulk changes with their flag stripped and upper-cased as `action`, and what each batch supplies.
cleaned AS (
    SELECT *, upper(regexp_replace(flag, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')) AS action,
           fincode IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL AS complete
    FROM price_changes
),
batches AS (
    SELECT batch_id, NOT bool_and(complete) AS refused, max(received_at) AS completed_at,
           list_distinct(flatten(list(sent_fields))) AS supplied
    FROM cleaned GROUP BY batch_id
),
acting AS (
    SELECT * FROM cleaned JOIN batches USING (batch_id)
    WHERE NOT refused AND action IN ('A', 'O', 'D') AND fincode IN (SELECT fincode FROM company_master)
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id, fincode, month, year) AS contenders
    FROM cleaned WHERE complete AND action IN ('A', 'O')
    QUALIFY row_number() OVER (PARTITION BY batch_id, fincode, month, year ORDER BY action DESC, row_seq DESC) = 1
)
