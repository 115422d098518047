"""Reusable DataFrame operators: top-k and ranking, exact percentiles, the previous row and running
maximum in a global order, and iterative graph algorithms."""
