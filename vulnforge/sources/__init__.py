"""Readers for landed feed tables and raw feed files."""

from vulnforge.sources.tables import load_table

__all__ = ["load_table"]
