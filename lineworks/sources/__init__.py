"""Reading the line tables and writing prepared tables and reports."""

from lineworks.sources.tables import LineTables, output_root, read_line_tables, write_table

__all__ = ["LineTables", "output_root", "read_line_tables", "write_table"]
