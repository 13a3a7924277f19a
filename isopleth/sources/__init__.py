"""Readers and writers for input tables, the object lake, forecast files, GeoJSON, warehouse tables and exports."""
