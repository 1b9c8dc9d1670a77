"""DataFrame -> DataFrame jobs over the ledger tables, grouped by subject."""
