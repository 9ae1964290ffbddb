"""Connected components and stored steps, as the corpus operators use them."""

from shelfsync.operators.components import connected_components, stored

__all__ = ["connected_components", "stored"]
