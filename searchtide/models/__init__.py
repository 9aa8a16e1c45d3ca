"""Models fitted to the fact table and the feed."""
