"""DataFrame transformations for parsing and statistics, and their shared helpers."""
