"""Business reports on demand, delays, couriers and incidents."""
