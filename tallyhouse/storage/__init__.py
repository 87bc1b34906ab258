"""Safe table writes: sort order, encodings, idempotent appends, upserts and compaction."""
