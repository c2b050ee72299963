"""Column expressions: business rules, exact arithmetic, text parsing and trading-day arithmetic."""
