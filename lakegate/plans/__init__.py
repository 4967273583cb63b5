"""End-to-end batch jobs that read an input and write output tables."""
