-- Reference result of at_risk (DuckDB over the raw line tables).
WITH
{typed_inputs},
{scores}
SELECT * EXCLUDE (_ord) FROM scored WHERE risk_level IN ('CRITICAL', 'HIGH')
