"""Operators on map nodes, ways and the road graph built from them."""
