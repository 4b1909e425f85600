"""Streaming jobs over the campaign export and the crawler observations."""
