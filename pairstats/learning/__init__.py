"""Models learned from the pair counts: classifiers, vectors, classes, clusters and topics."""
