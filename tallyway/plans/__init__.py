"""Query plan helpers shared by operators: checkpointing, skew handling, ranking and cross joins."""
