"""Reports on the feed and on the weather it describes."""
