"""Bike-share feeds: free-floating vehicles, stations, pricing plans and vehicle types."""
