"""DataFrame transformations that each process all streams in the fleet at once."""
