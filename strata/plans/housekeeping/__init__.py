"""Maintenance tasks across all sources: archive retention and warehouse inventory."""
