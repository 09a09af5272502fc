"""Column expressions shared by the operators."""

from nextcart.functions.hashing import seeded_hash, seeded_hash_sql
from nextcart.functions.scores import SCALE, cosine, from_fixed, ideal_dcg, to_fixed

__all__ = ["SCALE", "cosine", "from_fixed", "ideal_dcg", "seeded_hash", "seeded_hash_sql", "to_fixed"]
