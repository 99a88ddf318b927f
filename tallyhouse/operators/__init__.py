"""Generic, CRM-independent DataFrame operators, parameterized by columns, keys and rules."""
