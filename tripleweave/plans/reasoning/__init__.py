"""Jobs that publish the ontology and apply it to the graph."""
