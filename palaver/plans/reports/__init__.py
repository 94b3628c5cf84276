"""Jobs that render reports and write reports or full chat transcripts as text files."""
