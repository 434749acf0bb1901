"""Table lineage and the analyses built on it."""
