"""Scalar functions of the mapping expression language and the type map."""
