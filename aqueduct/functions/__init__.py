"""Column-level helpers: payload text, parsed times, revenue, JSON and protobuf codecs."""
