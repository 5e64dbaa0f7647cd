"""Incremental versions of analyses over arriving files (Structured Streaming).

Stateful jobs keep their aggregation state in the query's checkpoint and merge each
micro-batch's updated keys into a versioned keyed table (``sinks.KeyedTableSink``), so a
stop, restart or replayed batch never double counts. Stateless jobs use the file sink,
whose metadata log makes the output exactly-once.
"""
