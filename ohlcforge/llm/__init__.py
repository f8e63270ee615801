"""Operators for preparing language-model training text: counting, scoring, joining, filtering,
packing, archiving and cleaning documents and web pages."""
