WITH
-- include runs
SELECT delivery_id, status AS prior_status, forced OR done IS NOT TRUE AS proceed,
       EXISTS (
           SELECT 1 FROM runs AS other
           WHERE other.done AND other.feed_name = asked.feed_name AND other.requested_date = asked.requested_date
       ) AS done_in_any_scope
FROM feed_deliveries AS asked LEFT JOIN runs USING (feed_name, requested_date, execution_context, execution_window)
