"""Column expressions used across the jobs; all evaluate inside the JVM."""
