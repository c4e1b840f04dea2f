"""Readers: upload dispatch, CSV records from stored lines, workbook cells, staging."""
