"""Column expressions shared by the jobs: money, text, parsing, dates and
skew-safe numbering.  All are built-in Spark expressions, so they stay inside
whole-stage code generation."""
