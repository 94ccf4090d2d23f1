"""Column functions for JSON text, feed times and casts."""
