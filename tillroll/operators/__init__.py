"""Generic relational operators used by the plans."""

from tillroll.operators.components import connected_groups
from tillroll.operators.joins import anti_join, broadcast_if_small, semi_join
from tillroll.operators.ranking import number_within, top_k_per_group

__all__ = ["anti_join", "broadcast_if_small", "connected_groups", "number_within", "semi_join", "top_k_per_group"]
