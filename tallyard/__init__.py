"""Spark jobs that load, maintain and analyse the data of an online shop."""
