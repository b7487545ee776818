"""Plans: the load, the analytical queries and the integrity checks."""
