"""Ranking, tree walks, neighbouring rows, constraint checks and updates as DataFrame operators."""
