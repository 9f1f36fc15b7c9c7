"""Generic DataFrame -> DataFrame steps that take column names as parameters."""
