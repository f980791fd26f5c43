"""Column expressions that run entirely in the JVM, for both batch and streaming DataFrames."""
