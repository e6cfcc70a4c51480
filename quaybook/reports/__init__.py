"""Read-only reports on the ledger, fetches, object store and silver table. Each takes DataFrames as input."""
