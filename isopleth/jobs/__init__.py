"""Jobs that write to the lake, warehouse tables or an export directory."""
