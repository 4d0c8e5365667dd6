"""Tables derived from a stored log of REST API calls and their JSON bodies. These jobs make no API requests."""
