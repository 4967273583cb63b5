"""Readers for landing folders, stored landing files, commit logs and raw input tables."""
