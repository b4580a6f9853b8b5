"""DataFrame-to-DataFrame operators: conform, validate, aggregate, join, audit."""
