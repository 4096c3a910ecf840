"""DataFrame transforms over interaction data; each works in batch and, where it is an
append-only or aggregating transform, on streaming DataFrames too."""
