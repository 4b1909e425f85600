"""Campaign jobs that compose the operators; each takes the folder of raw tables."""
