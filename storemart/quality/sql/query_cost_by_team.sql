WITH jobs AS (
    SELECT *, creation_time::DATE - dayofweek(creation_time)::INTEGER AS week_start
    FROM (SELECT DISTINCT * FROM job_log WHERE job_type = 'QUERY')
),
costed AS (
    SELECT *,
        coalesce(sum(total_bytes_billed) OVER (PARTITION BY week_start, team, dashboard), 0) AS of_dashboard,
        sum(total_bytes_billed) OVER (PARTITION BY week_start) AS of_week
    FROM jobs
)
SELECT
    week_start,
    team,
    count(*) AS query_jobs,
    coalesce(sum(total_bytes_billed), 0)::BIGINT AS bytes_billed,
    coalesce(sum(total_bytes_processed), 0)::BIGINT AS bytes_processed,
    coalesce(sum(total_bytes_billed) FILTER (dashboard IS NOT NULL), 0)::BIGINT AS dashboard_bytes_billed,
    first(dashboard ORDER BY of_dashboard DESC, dashboard) FILTER (dashboard IS NOT NULL) AS costliest_dashboard,
    bytes_billed::DOUBLE / nullif(max(of_week), 0) AS share_of_week
FROM costed
GROUP BY week_start, team
