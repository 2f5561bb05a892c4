"""DataFrame-to-DataFrame operators: documents, change propagation, marks, migration,
validation, document payloads, ordering, statistics, text and search."""
