"""Intermediate tables in the session's shared folder, and connected components over them."""

from eventlens.operators.components import components, stored

__all__ = ["components", "stored"]
