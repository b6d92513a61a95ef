"""DataFrame -> DataFrame operators of the term-trend warehouse."""
