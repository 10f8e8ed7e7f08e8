"""DataFrame-to-DataFrame operators; column names are fixed by kosar.schema."""
