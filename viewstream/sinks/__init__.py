"""Writers: JSON encoding, keyed records, and replay-safe upsert and append tables."""
