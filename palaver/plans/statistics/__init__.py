"""Jobs that compute the eleven statistics per chat and per sender."""
