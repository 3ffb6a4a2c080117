"""Pipeline for the brewery directory, ingested daily in runs that each land a subset of the listings."""
