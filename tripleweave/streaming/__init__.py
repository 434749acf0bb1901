"""Structured Streaming jobs that incrementally update parts of the graph as log rows arrive.

Rows may be duplicated or arrive arbitrarily late, so state cannot be bounded by a watermark. It is kept on disk in
Spark's RocksDB state store and checkpointed alongside the output. Each micro-batch looks up only its own keys in
the state store and appends only the changes; it never reads or rewrites existing output.
"""
