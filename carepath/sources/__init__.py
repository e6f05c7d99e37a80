"""Readers of encounter tables, layout specifications and raw deliveries."""
