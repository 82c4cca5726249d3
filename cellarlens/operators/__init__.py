"""DataFrame-to-DataFrame operators: cleaning, merging, aggregation, extraction and matching."""
