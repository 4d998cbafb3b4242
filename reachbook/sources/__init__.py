"""Readers for tables, landing folders, workbooks and archived reports."""
