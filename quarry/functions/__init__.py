"""Column expressions shared by the operators: text cleaning, vectors, ordering."""
