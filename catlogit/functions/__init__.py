"""Column expressions shared by all operators (JVM-side, whole-stage codegen)."""
