-- Reference result of route_fallback (DuckDB over the raw line tables).
WITH
{reply_checks}
SELECT * FROM routed
