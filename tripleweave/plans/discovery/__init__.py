"""Graph pattern queries for asset discovery, usage analysis and issue detection."""
