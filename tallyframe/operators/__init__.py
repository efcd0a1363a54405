"""DataFrame -> DataFrame steps of the lake's jobs."""
