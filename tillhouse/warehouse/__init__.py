"""Star schema ETL: extract, transform, validate and merge changes, then log the run."""
