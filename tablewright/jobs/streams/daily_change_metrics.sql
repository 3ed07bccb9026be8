SELECT updated_at::DATE AS metric_day, channel, count(DISTINCT change_id) AS change_count,
       count(DISTINCT change_id) FILTER (status IN ('return_pending', 'returned')) AS return_count
FROM order_updates WHERE updated_at IS NOT NULL
GROUP BY metric_day, channel
