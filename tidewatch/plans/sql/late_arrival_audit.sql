-- Reference result of late_arrival_audit (DuckDB over the raw line tables).
WITH
{typed_inputs}
SELECT source_file, count(*)::BIGINT AS lines, count(*) FILTER (WHERE metric_date IS NULL)::BIGINT AS undated,
  count(*) FILTER (WHERE (CAST(timezone('UTC', loaded_at) AS DATE) - metric_date) > 1)::BIGINT AS late,
  max(CAST(timezone('UTC', loaded_at) AS DATE) - metric_date)::BIGINT AS max_lag_days
  FROM typed_metrics GROUP BY source_file
