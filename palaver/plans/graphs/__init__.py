"""Jobs that run graph analytics on the feed."""
