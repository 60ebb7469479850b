SELECT *, lag(row_count) OVER in_order AS previous_rows, avg(row_count) OVER recent AS usual_rows
FROM (
    SELECT DISTINCT path, timezone('UTC', written_at) AS written_at, run_id, row_count
    FROM write_log
    WHERE mode = 'overwrite'
)
WINDOW in_order AS (PARTITION BY path ORDER BY written_at, run_id, row_count),
    recent AS (in_order ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 3 AND row_count < usual_rows / 2
