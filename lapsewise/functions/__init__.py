"""Column expressions that use Spark's built-in functions to benefit from code generation."""
