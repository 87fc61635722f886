"""Peer search, clustering, forecasts and matching."""
