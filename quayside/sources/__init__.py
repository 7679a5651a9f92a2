"""Extraction from the stores, the load log, bronze landing and archiving."""
