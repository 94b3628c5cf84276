"""Jobs that analyze chat and sender activity over time."""
