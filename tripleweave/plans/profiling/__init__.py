"""Graph profiling with bounded-size sketches."""
