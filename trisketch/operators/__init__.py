"""DataFrame-to-DataFrame operators for graphs, triangles, frequencies and sketches."""
