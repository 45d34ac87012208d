"""Schemas, table readers, landing-file decoding and the storage layout."""
