"""Column expressions: every function takes and returns ``Column`` objects,
so they run inside Spark's generated code on batch and streaming frames."""
