-- Reference result of enrichment_usage (DuckDB over the raw line tables).
WITH
{reply_checks}
SELECT count(*)::BIGINT AS api_calls_made, coalesce(sum(coalesce(input_tokens, 0)), 0)::BIGINT AS input_tokens,
  coalesce(sum(coalesce(output_tokens, 0)), 0)::BIGINT AS output_tokens,
  (coalesce(sum(coalesce(input_tokens, 0)), 0) + coalesce(sum(coalesce(output_tokens, 0)), 0))::BIGINT AS total_tokens,
  (SELECT count(*) FROM routed WHERE generated_by = 'template')::BIGINT AS fallbacks_triggered
FROM attempts WHERE found
