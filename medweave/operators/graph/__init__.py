"""The lineage graph and its algorithms. Edges run from a predicate to the device that cites it."""
