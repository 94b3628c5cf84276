"""Jobs that read, parse and validate exports, lexicons and external message tables."""
