"""Column-to-Column expressions: cleaning rules, URL rules and document names."""
