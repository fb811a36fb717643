"""Column expressions: cleaning rules, text analysers, geo distance."""
