"""Column expressions shared by the operators: JSON probes, text cleaning,
URL domain rules, exact rounding and time parsing. All are built-in Spark
expressions, so they run inside whole-stage code generation."""
