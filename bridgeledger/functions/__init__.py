"""Column expressions shared by the operators: text, dates, money and scans."""
