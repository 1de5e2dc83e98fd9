"""Data sources and sinks: input tables, the landing zone, the warehouse and scratch space."""
