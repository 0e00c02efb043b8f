"""Graph jobs over tracks and artists: connected components, genre propagation and PageRank."""
