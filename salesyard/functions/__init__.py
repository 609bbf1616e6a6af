"""Column-level rules shared by every layer (see :mod:`salesyard.functions.expressions`)."""
