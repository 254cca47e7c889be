"""Column expressions: probability-row arithmetic and feature transforms, all JVM-side."""
