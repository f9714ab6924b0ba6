"""Readers and writers: input tables, landed filing documents, stored warehouse
tables and CSV reports."""
