"""Column expressions applied to whole tables (JVM-side built-ins)."""
