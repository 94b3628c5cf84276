"""Readers for export files, word lists and the tables of other chat apps."""
