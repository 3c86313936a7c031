"""Output sinks for warehouse tables, file exports and databases."""
