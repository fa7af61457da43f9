"""Jobs and queries composed from the operators, sources and sinks."""
