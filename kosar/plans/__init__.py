"""Jobs composed from the operators: preparation, splitting and rating,
training and search, evaluation and serving."""
