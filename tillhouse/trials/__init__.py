"""Run the warehouse jobs and streams on an extract. Not needed for persistent warehouses."""
