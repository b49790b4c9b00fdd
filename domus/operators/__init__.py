"""DataFrame-to-DataFrame operators: parsing, validation, de-duplication, filters, statistics."""
