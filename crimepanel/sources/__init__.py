"""Readers for landed inputs: workbook rows, population responses, boundaries, listings."""
