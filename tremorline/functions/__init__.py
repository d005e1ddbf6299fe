"""Column expressions for number and timestamp parsing, URLs, aggregates and planar geometry."""
