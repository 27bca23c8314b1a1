"""Readers: named tables, monthly files, the paged API and JDBC."""
