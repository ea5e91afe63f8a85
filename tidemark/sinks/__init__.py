"""Writers: CSV landing batches, keyed messages, keyed targets and saved cursors."""
