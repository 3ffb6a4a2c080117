"""Readers for landed files and input tables, and storage for warehouse tables."""
