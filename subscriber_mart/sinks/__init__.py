"""Writers for warehouse tables, extracts, backups and archives. Every write is safe to retry."""
