"""Graph analytics on players who shared a team season.

Every job works on the bipartite graph of players and team seasons. None expands a roster into all
its teammate pairs, so a huge roster or a player on every roster costs only its own edges.
"""
