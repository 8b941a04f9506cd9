"""Rule jobs: requests from the log applied to the tables as batches."""
