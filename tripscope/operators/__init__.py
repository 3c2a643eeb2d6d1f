"""DataFrame-to-DataFrame steps of the trip and text jobs."""
