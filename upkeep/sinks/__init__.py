"""Writers: keyed upserts, append-only logs and run clocks."""
