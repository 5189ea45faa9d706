"""Planning steps, each implemented as a DataFrame transformation."""
