"""End-to-end jobs built from the operators, and entry points over a table folder."""
