"""Storage for warehouse tables, published documents and intermediate results."""
