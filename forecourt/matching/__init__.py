"""Record linkage for duplicates, households, shared vehicles and misspelt place names."""
