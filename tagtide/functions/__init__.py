"""Column expressions shared by the operators: message bodies, reading times."""
