"""DataFrame-to-DataFrame operators: the building blocks of the marts and reports."""
