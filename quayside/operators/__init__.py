"""Set-level operators: dedup, insert-only and type-2 merges, replay, hierarchies."""
