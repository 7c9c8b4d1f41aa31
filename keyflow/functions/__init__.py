"""Column-expression functions: text, labels and Avro framing, all JVM-side."""
