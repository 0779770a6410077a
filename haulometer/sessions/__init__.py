"""Clickstream analytics for the customer app: how sessions convert from viewing the freight option to booking it."""
