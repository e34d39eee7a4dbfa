"""Approximate queries with documented error bounds, using sketches much smaller than the corpus."""
