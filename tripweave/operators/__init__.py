"""DataFrame-to-DataFrame building blocks of the mobility jobs."""
