"""Business reports on the star schema: customers, revenue and prices."""
