"""Readers for the source tables, and writers for intermediate stages, tables and exports."""
