"""DataFrame -> DataFrame building blocks: relational, pairs, graph, iterative, sketches, reviews."""
