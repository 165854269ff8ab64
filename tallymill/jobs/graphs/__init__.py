"""Graph jobs on a sparse adjacency matrix: PageRank, components, paths, triangles and smoothing."""
