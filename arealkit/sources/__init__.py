"""Table readers, coverage-list cleaning and output sinks."""
