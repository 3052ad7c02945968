"""Relational building blocks shared by the market jobs."""
