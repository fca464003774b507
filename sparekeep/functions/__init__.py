"""Column expressions. Everything here runs inside the JVM and starts no job."""
