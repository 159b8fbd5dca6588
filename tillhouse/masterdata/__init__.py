"""Master data: entity resolution for customers and locations, and attribute history."""
