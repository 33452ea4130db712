"""Descriptive models fitted to price history. They do not forecast prices or generate signals."""
