"""Individual steps of the extract, each run in isolation on full tables.

Use them to find the step that causes a missing worklist row or a null or duplicated value. They share their rules and
lookups with the extract, so they cannot drift from it.
"""
