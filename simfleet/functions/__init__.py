"""Column expressions: megabyte rule, billing periods, time zones, exact decimals, filters, rules, text."""
