"""Column expressions for record parsing, UTC time buckets and deterministic random numbers."""
