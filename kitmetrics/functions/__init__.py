"""Built-in column expressions used across the reports (see ``exprs``)."""
