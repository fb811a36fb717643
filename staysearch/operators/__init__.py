"""DataFrame-to-DataFrame operators: collections, postings, search, predicates, facets."""
