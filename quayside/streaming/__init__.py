"""Structured Streaming loads of silver tables and the order fact."""
