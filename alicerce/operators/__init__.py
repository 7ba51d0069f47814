"""General-purpose DataFrame operators that Spark lacks or that its built-ins handle poorly under skew."""
