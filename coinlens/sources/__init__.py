"""Typed readers for the stored tables and raw statement uploads."""
