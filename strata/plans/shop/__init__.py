"""Pipelines for the web shop source, which delivers nine full CSV extracts per day."""
