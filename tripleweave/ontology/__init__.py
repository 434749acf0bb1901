"""The RDFS ontology that describes the graph's classes and properties."""

__all__ = []
