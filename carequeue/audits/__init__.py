"""Worklist audits covering filter impact, misleading output and source data quality."""
