"""``DataFrame -> DataFrame`` operators, grouped by role."""
