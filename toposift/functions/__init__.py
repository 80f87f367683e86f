"""Column expressions: values, text, name priorities, patterns and geometry."""
