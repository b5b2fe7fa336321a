"""Algorithms on the bipartite person-show graph of credits. A cast is never expanded into pairwise edges."""
