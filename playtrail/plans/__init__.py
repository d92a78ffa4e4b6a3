"""Jobs that build and maintain the stored marts: full refreshes, daily incremental loads, merges and repairs."""
