"""DataFrame -> DataFrame operators over flight tables."""
