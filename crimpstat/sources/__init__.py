"""Readers for the raw logs, the upload listing, sheet cells and workbook files."""
