"""Column-level building blocks. Every function returns a ``Column`` and runs inside whole-stage codegen."""
