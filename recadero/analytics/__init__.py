"""Analytics queries for demand, clients, couriers, locations, delays and incidents."""
