"""DataFrame transformations that define each lakehouse table. The jobs write the results."""
