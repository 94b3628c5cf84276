"""Jobs that analyze conversation sessions and reply patterns in the feed."""
