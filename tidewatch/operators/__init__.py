"""DataFrame -> DataFrame operators of the engagement job."""
