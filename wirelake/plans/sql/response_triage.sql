SELECT origin_endpoint, response_id, outcome, CAST(coalesce(len(records), 0) AS INT) AS record_count
FROM responses
