"""Column expressions shared by the operators: hashing, time parsing, vectors."""
