"""Column expressions shared by the operators: date parsing, calendar parts, arithmetic."""
