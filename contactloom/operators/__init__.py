"""Generic DataFrame operators, independent of the contact model and parameterized by column name."""
