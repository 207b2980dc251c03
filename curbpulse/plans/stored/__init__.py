"""Queries that maintain a stored table or topic and return its contents."""
