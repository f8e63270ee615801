"""DataFrame -> DataFrame building blocks for bar jobs."""
