"""Persisted tables that are updated incrementally. Reprocessing a batch is idempotent."""
