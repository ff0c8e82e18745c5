"""Raw sources: gates, first-arrival dedup, canonical records, registry and cursors."""
