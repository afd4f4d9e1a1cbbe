"""Readers and writers: landed tables, CSV exports, basket files, pair lists."""
from basketlab.sources.invoice_text import parse_invoice_text
from basketlab.sources.tables import INVOICE_COLUMNS, read_table

__all__ = [
    "INVOICE_COLUMNS",
    "parse_invoice_text",
    "read_table",
]
