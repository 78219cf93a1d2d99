"""Mailing business logic as lazy DataFrame plans, from source rows to routed vendor records."""
