"""DataFrame-to-DataFrame operators: the business logic of the curated datasets and reports."""
