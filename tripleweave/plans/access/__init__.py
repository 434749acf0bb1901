"""Grants, ownership and access reviews."""
