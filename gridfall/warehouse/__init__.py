"""Warehouse layers and the load and merge jobs that populate them."""
