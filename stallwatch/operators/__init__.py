"""Generic DataFrame operators, parameterized by column name and free of seller-specific logic."""
