"""The study: its tables, predicates and jobs, composed from the operators."""
