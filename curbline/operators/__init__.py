"""Distributed operators that Spark lacks: spatial joins, graph search and skew-resistant ordering."""
