"""Column expressions: KPI arithmetic, date parsing and CSV field handling."""
