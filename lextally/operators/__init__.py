"""DataFrame operators: tokens, exact counts, merges, sorts, counters, sketches, filters."""
