"""DataFrame -> DataFrame operators of the mart: measurements, star, checks, analytics."""
