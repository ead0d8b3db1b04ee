"""Readers and writers: input tables, the table store, CSV reports and databases."""
