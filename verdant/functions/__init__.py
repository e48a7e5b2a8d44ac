"""Column-expression building blocks (pure Spark SQL expressions, no UDFs)."""
