"""DataFrame -> DataFrame building blocks. Each takes the tables it needs as arguments."""
