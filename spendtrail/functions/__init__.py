"""Column expressions for parsing raw values, date logic and money arithmetic."""
