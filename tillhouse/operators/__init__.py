"""Generic DataFrame transformations, parameterised by column name and free of sales logic."""
