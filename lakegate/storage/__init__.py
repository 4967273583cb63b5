"""Table readers and writers, and the shared working directory."""
