"""Column expressions. All are Spark built-ins, so they stay inside whole-stage codegen."""
