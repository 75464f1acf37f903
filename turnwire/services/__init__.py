"""Clients for the remote language model and news search services, with live and replay implementations."""
