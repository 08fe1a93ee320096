"""DataFrame operators: body validation and unnesting, tag dimension, lookup,
schema documents, envelope packing, JSON flattening."""
