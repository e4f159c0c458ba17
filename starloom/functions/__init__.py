"""Column expressions for conversions, text, measures and geometry."""
