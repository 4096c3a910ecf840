"""Writers: log publishing, raw-table upsert, snapshot replace, archive append and purge."""
