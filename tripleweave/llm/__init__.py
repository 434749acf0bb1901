"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

The operators are DataFrame transformations; ``queries`` applies each to a directory of tables.
Nothing else in the library depends on this package.
"""
