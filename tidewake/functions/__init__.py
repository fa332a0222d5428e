"""Column expressions for timestamps, monetary amounts, change events, message framing and Avro."""
