-- Reference result of classify_failures (DuckDB over the raw line tables).
WITH
{reply_checks}
SELECT * FROM failures
