"""Declared input schemas, table readers, the corpus reader and sinks."""
