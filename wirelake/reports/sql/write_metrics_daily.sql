SELECT CAST(timezone('UTC', written_at) AS DATE) AS write_date, table_name, mode,
    count(*) AS write_count, count(DISTINCT run_id) AS run_count,
    count(DISTINCT path) AS path_count, CAST(sum(row_count) AS BIGINT) AS rows_written,
    max(row_count) AS largest_write, median(row_count) AS median_write
FROM (SELECT DISTINCT * FROM write_log)
GROUP BY ALL
