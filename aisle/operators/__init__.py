"""DataFrame-to-DataFrame building blocks of the catalog retrieval engine."""
