"""Column expressions: string and date helpers, value rendering and text dialects."""
