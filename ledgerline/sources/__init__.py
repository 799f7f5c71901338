"""Table readers, file routing, snapshot stores and sinks."""
