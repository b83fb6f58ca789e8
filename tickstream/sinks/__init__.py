"""Writers: replay-safe appends, bar upserts, keyed topic records, notifications."""
