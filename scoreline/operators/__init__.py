"""DataFrame -> DataFrame operators behind the batch and streaming jobs."""
