"""Analytics on the cleaned catalogue, in addition to the four gold tables."""
