"""DataFrame -> DataFrame operators.  Each handles every instrument at once."""
