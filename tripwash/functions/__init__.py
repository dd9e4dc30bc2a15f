"""Column-expression helpers: everything here returns a ``Column`` and stays
inside Spark's whole-stage code generation (no Python UDFs)."""
