"""Read inputs and publish results on any file system that Spark supports."""
