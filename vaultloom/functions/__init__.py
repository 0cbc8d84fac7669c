"""Column expressions for hashing, masking, timestamps and CSV fields. All of them run inside the JVM."""
