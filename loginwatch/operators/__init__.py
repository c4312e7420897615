"""DataFrame -> DataFrame steps of the detector and its jobs."""
