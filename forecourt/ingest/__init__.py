"""Address ingestion: validate incoming CSV files, append them to the history and update the current table."""
