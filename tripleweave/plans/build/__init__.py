"""Jobs that validate the sources and write, refresh and export the graph."""
