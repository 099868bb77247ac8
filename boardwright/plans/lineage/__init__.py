"""Lineage of published reports: the shares, tables, columns and queries they depend on."""
