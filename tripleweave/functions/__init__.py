"""Column expressions for IRIs, literals and N-Triples lines, using only built-in Spark functions."""
