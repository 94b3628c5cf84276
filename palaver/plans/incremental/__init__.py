"""Jobs that load tables incrementally in batches and return the persisted results."""
