WITH trips AS (
    SELECT zone_id, delivered_at::DATE AS day, on_time_flag
    FROM {{timed_deliveries}}
    WHERE delivery_status IN ('delivered', 'delivered_late') AND delivered_at IS NOT NULL
),
perfect AS (
    SELECT zone_id, day, count(*) AS trips
    FROM (SELECT * FROM trips WHERE zone_id IS NOT NULL UNION ALL SELECT NULL, day, on_time_flag FROM trips)
    GROUP BY ALL
    HAVING bool_and(on_time_flag)
),
starts AS (
    SELECT * FROM perfect
    QUALIFY lag(day) OVER (PARTITION BY zone_id ORDER BY day) IS DISTINCT FROM day - 1
)
SELECT zone_id, first_date, max(day) AS last_date, count(*) AS run_days, sum(trips)::BIGINT AS deliveries
FROM (
    SELECT *, (
        SELECT max(s.day) FROM starts AS s WHERE s.zone_id IS NOT DISTINCT FROM p.zone_id AND s.day <= p.day
    ) AS first_date
    FROM perfect AS p
)
GROUP BY ALL
HAVING count(*) >= 3
