"""DataFrame operators: panels, year pairs, growth, purchasing power, GDP fits, quote and payroll statistics."""
