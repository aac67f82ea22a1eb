"""Generic DataFrame operators; they take column names as arguments."""

from freshviews.operators.joins import anti_join, enrich, semi_join
from freshviews.operators.latest import first_per_key, latest_per_key
from freshviews.operators.ordering import global_ordinal, rank_within_groups, top_k
from freshviews.operators.setops import union_all, union_keys

__all__ = [
    "anti_join", "enrich", "semi_join", "first_per_key", "latest_per_key",
    "global_ordinal", "rank_within_groups", "top_k", "union_all", "union_keys",
]
