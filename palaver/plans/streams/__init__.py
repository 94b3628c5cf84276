"""Jobs that replay stored tables as a stream and return the final result."""
