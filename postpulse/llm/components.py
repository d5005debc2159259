"""Connected components and written tables, as the corpus operators use them."""

from postpulse.operators.components import connected_components, written

__all__ = ["connected_components", "written"]
