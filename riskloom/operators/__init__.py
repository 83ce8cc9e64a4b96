"""Generic DataFrame operators, parameterised by column name and free of lending-specific logic."""
