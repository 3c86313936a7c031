"""Readers for the raw inputs: code lists, monthly arrival files and unparsed deliveries."""
