"""Core tables derived from orders: facts, the monthly panel, scores and seller snapshots."""
