"""Streaming loads: the sales fact and the product dimension kept current from feeds read as streams."""
