"""Reading the raw feeds, fetching documents, and the stored tables."""
